"""Tests for secret scanning against Python's regular expressions. All credentials in this file are fake."""

import hashlib
import re
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chaindesk.llm import jobs
from chaindesk.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    all_of,
    any_of,
    build_index,
    search_index,
    trigram_query,
)
from tests.llm.support import column, documents, collect_sorted, write_corpus

ACCESS_KEY = "AKIA" + "X7" * 8


def brute_force(text, rules):
    spans = [
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        f"{rules[rule_index].kind}:{start}:{end}"
        for start, rule_index, end in sorted(spans)
    ]


def random_fragment_texts(count):
    rng = Random(0)
    fragments = [
        *(
            "password",
            "PassWD",
            "secret",
            "toKen",
            "to\N{KELVIN SIGN}en",
            "api_key",
            "APIKEY",
            "token=",
            "secret: '",
        ),
        *(
            "=",
            " = ",
            ":",
            '"',
            "'",
            " ",
            "\n",
            "é",
            "😀",
            "İ",
            "x",
            "abcde",
            "AKIA",
            "AKIA" + "Z" * 15,
            ACCESS_KEY,
        ),
        *(
            "0123456789ab",
            "f" * 23,
            "ghp_" + "a" * 36,
            "Bearer " + "b" * 20,
            "db://me:word@host",
            "xoxb-" + "1" * 10,
        ),
        *("-----BEGIN TEST PRIVATE KEY-----", " " + ".".join(["eyJ" + "c" * 8] * 3)),
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = [f'😀 Token = "{"f" * 24}"', "password=abcde secret:abcdef"]
    rows = collect_sorted(
        jobs.secret_scan(spark, write_corpus(tmp_path, documents=texts))
    )
    expected = ["assign:2:35,hex:11:35", "assign:15:28"]
    assert column(rows, "spans") == expected
    assert column(rows, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", all_of(["aki", "kia"])),
        ("abc|defg", any_of(["abc", all_of(["def", "efg"])])),
        ("a[bc]d", any_of(["abd", "acd"])),
        ("ab_?c", any_of(["abc", all_of(["ab_", "b_c"])])),
        (r"(abc)+\s*(def)*x{5}", all_of(["abc", "xxx"])),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|de", MATCH_ALL),
        ("a[^bc]d", MATCH_ALL),
        (r"\p{L}abc", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, query):
    assert trigram_query(pattern) == query


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        satisfies(text, part) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", "[c-e]", ".", "é", r"\d"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(children, st.sampled_from(["?", "*", "+", "{2}", "{2,4}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
    ),
    max_leaves=8,
)


@settings(
    max_examples=200,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abBcdeé1 "))
    assert satisfies(text, trigram_query(pattern))


def test_index_returns_only_documents_with_all_trigrams(spark):
    texts = {
        3: "see AKIA",
        4: "aki",
        5: "kia",
        70: "kia and aki",
        -1: "AKIA",
        200: "none",
    }
    index = build_index(
        documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
        )
    )
    blocks_df = search_index(index, {"key": trigram_query("AKIA")})
    assert sorted(blocks_df.collect()) == [(-1, -(2**63)), (0, 1 << 3), (1, 1 << 6)]
