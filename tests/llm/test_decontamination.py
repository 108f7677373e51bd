"""Tests for BM25 retrieval against brute-force scoring and for detection of injected leaks. Test items are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from chaindesk.llm import bm25, jobs
from chaindesk.llm.decontamination import (
    DecontaminationConfig,
    as_completions,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    DUPLICATE_TEXT,
    VERY_LONG_TEXT,
    column,
    documents,
    edited,
    collect_sorted,
    make_edge_case_documents,
    random_text,
    read_rows,
    make_table_df,
    with_conflicting_columns,
)


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, question string, answer string")


def make_completions_df(spark, texts):
    return as_completions(make_table_df(spark, "benchmark", texts))


def brute_force_bm25_shares(entries, queries):
    term_counts = [Counter(entry.tolist()) for entry in entries]
    doc_freq = Counter(term for counts in term_counts for term in counts)
    mean_length = np.mean([len(e) for e in entries])
    for entry_id, counts in enumerate(term_counts):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * counts.total() / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in counts.items()
        }
        for query_id, query in enumerate(queries):
            yield (query_id, entry_id), sum(
                weights.get(term, 0) for term in set(query.tolist())
            ) / sum(weights.values())


@pytest.mark.parametrize("threshold", [0.05, 0.45, 0.999999])
@pytest.mark.parametrize("block_entries", [1, 4, 1000])
def test_block_max_wand_matches_brute_force_scoring(
    monkeypatch, block_entries, threshold
):
    monkeypatch.setattr(bm25, "_BLOCKS_AT_ONCE", 3000)
    random = np.random.default_rng(0)
    entries = [
        random.zipf(1.3, random.integers(1, 25)).astype(np.uint64) for _ in range(150)
    ]
    queries = [
        random.zipf(1.3, random.integers(0, 90)).astype(np.uint64) for _ in range(120)
    ] + entries[-3:]
    actual = [
        ((query_id, entry_id), score)
        for hits in bm25.search(
            bm25.build_index(entries, block_entries), queries, threshold
        )
        for query_id, entry_id, score in zip(
            *(values.tolist() for values in hits), strict=True
        )
    ]
    expected = {
        pair: score
        for pair, score in brute_force_bm25_shares(entries, queries)
        if score >= threshold
    }
    assert len(actual) == len(expected) > 0
    assert dict(actual) == pytest.approx(expected)


def test_queries_without_indexed_terms_return_no_hits():
    index = bm25.build_index([np.array([1, 2], np.uint64)], block_entries=4)
    assert not list(
        bm25.search(index, [np.array([], np.uint64), np.array([0, 3], np.uint64)], 0.1)
    )


def test_job_flags_only_documents_containing_benchmark_items(spark, recorded_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(recorded_dir, "documents")}
    items = read_rows(recorded_dir, "benchmark")
    rows = collect_sorted(jobs.benchmark_decontamination(spark, recorded_dir))
    assert column(rows, "doc_id") == sorted(texts)
    assert any(column(rows, "contaminated"))
    for row in rows:
        expected_ids = sorted(
            item["item_id"] for item in items if item["text"] in texts[row["doc_id"]]
        )
        assert (column(row["leaks"], "item_id"), row["contaminated"]) == (
            expected_ids,
            bool(expected_ids),
        )


@pytest.mark.parametrize("index_bytes", [1 << 20, 6000], ids=["one index", "several"])
def test_finds_items_of_any_length_at_every_offset(spark, index_bytes):
    random = Random(1)
    items = [
        random_text(random, length) for length in (6, 14, 31, 32, 33, 64, 200, 700) * 2
    ]
    texts = [
        f"{random_text(random, start)} {items[start % 16]} {random_text(random, start % 3 * 50)}"
        for start in range(400)
    ]
    clean = [random_text(random, 300) for _ in range(100)]
    settings = DecontaminationConfig(index_bytes=index_bytes)
    leaks = find_leaks(
        documents(spark, texts + clean), make_completions_df(spark, items), settings
    )
    assert [tuple(row.values()) for row in collect_sorted(leaks)] == [
        (doc_id, doc_id % 16, pytest.approx(1), 1, 1) for doc_id in range(400)
    ]


def test_leak_requires_question_word_order_but_not_exact_match(spark):
    random = Random(2)
    question = random_text(random, 30)
    answer = random_text(random, 10)
    cases = {
        "restyled": f"“{question.upper().replace(' ', ', ')}”—{answer}",
        "edited": edited(random, f"{question} {answer}", 3),
        "question alone": question,
        "answer alone": answer,
        "words in another order": " ".join(reversed(f"{question} {answer}".split())),
        "a quarter of the question": " ".join(question.split()[:8]),
    }
    docs = documents(
        spark,
        [
            f"{random_text(random, 70)} {text} {random_text(random, 70)}"
            for text in cases.values()
        ],
    )
    items = make_items_df(
        spark, [(7, question, answer), (8, random_text(random, 30), "yes")]
    )
    leaks = {
        list(cases)[row["doc_id"]]: row
        for row in collect_sorted(find_leaks(docs, items))
    }
    assert list(leaks) == ["restyled", "edited", "question alone"]
    assert (
        leaks["restyled"]["question_overlap"],
        leaks["restyled"]["answer_overlap"],
    ) == (1, 1)
    assert (
        leaks["question alone"]["question_overlap"],
        leaks["question alone"]["answer_overlap"],
    ) == (1, 0)


def test_long_quotation_is_flagged_despite_low_overlap_ratio(spark):
    random = Random(4)
    item_words = random_text(random, 700).split()
    quotes = [
        " ".join(item_words[start : start + length])
        for length in (50, 40)
        for start in range(0, 651, 13)
    ]
    docs = documents(
        spark,
        [
            f"{random_text(random, 70)} {quote} {random_text(random, 70)}"
            for quote in quotes
        ],
    )
    leaks = collect_sorted(
        find_leaks(docs, make_completions_df(spark, [" ".join(item_words)]))
    )
    assert column(leaks, "doc_id") == list(range(len(quotes) // 2))


def test_handles_edge_case_rows(spark):
    suffix = random_text(Random(3), 20)
    items = [
        (1, None, None),
        (2, "", "?"),
        (3, "of the", "a"),
        *[(4, None, suffix)] * 2,
        (None, DUPLICATE_TEXT, None),
    ]
    docs = make_edge_case_documents(spark, f"{VERY_LONG_TEXT} {suffix}")
    rows = collect_sorted(
        flag_contaminated(docs, with_conflicting_columns(make_items_df(spark, items)))
    )
    assert column(rows, "doc_id") == EDGE_CASE_IDS
    assert [column(row["leaks"], "item_id") for row in rows] == [
        [],
        [],
        [],
        [None],
        [None],
        [4],
    ]
    assert (
        rows[-1]["leaks"][0]["question_overlap"],
        rows[-1]["leaks"][0]["answer_overlap"],
    ) == (None, 1)


def test_flags_nothing_without_usable_benchmark_items(spark):
    for items in ([], [None, "too short"]):
        flagged = flag_contaminated(
            documents(spark, ["too short"]), make_completions_df(spark, items)
        )
        assert flagged.collect() == [(0, False, [])]
