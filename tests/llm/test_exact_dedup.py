import hashlib
from random import Random

import pytest

from chaindesk.llm import exact_dedup, jobs, statements
from chaindesk.llm.exact_dedup import (
    ContentHashTable,
    ExactDedupConfig,
    DuplicateGroup,
    exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    VERY_LONG_TEXT,
    column,
    documents,
    collect_sorted,
    make_edge_case_documents,
    random_text,
    run_sql,
)
from tests.support.comparison import assert_same_rows


def brute_force(texts):
    normalized = [(text or "").encode().lower() for text in texts]
    groups = [
        [
            other_id
            for other_id, other_text in enumerate(normalized)
            if other_text == text
        ]
        for text in normalized
    ]
    return [
        (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, (text, group) in enumerate(zip(normalized, groups, strict=True))
    ]


def test_job_matches_reference_sql(spark, recorded_dir):
    assert_same_rows(
        jobs.exact_dedup(spark, recorded_dir),
        run_sql(statements.EXACT_DUPLICATES, recorded_dir),
    )


def test_case_folding_is_ascii_only_and_optional(spark):
    docs = documents(spark, ["Café", "CAFé", "CAFÉ", "café ", "K", "\N{KELVIN SIGN}"])
    assert column(collect_sorted(exact_duplicates(docs)), "keep_id") == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]
    assert all(
        column(
            collect_sorted(exact_duplicates(docs, ExactDedupConfig(fold_case=False))),
            "kept",
        )
    )


def test_repartitions_overflowing_buckets(spark, monkeypatch):
    random = Random(0)
    levels = []
    partition_and_probe = exact_dedup._partition_and_probe
    distinct = [random_text(random, random.choice([1, 30, 400])) for _ in range(150)]
    texts = [
        random.choice([text, text.capitalize()])
        for text in random.choices(distinct + distinct[:1] * 75, k=600)
    ]

    def record_level(records, settings, level):
        levels.append(level)
        return partition_and_probe(records, settings, level)

    monkeypatch.setattr(exact_dedup, "_partition_and_probe", record_level)
    groups = exact_duplicates(
        documents(spark, texts), ExactDedupConfig(table_bytes=6000, fanout=3)
    )
    assert [tuple(row.values()) for row in collect_sorted(groups)] == brute_force(texts)
    assert len(levels) >= 3


def test_map_side_dedup_shuffles_duplicate_content_once_per_task(spark, monkeypatch):
    shuffled_counts = []
    partition_and_probe = exact_dedup._partition_and_probe

    def count_content_rows(records, settings, level):
        shuffled_counts.append(records.filter("content IS NOT NULL").count())
        return partition_and_probe(records, settings, level)

    monkeypatch.setattr(exact_dedup, "_partition_and_probe", count_content_rows)
    groups = exact_duplicates(
        spark.range(20_000, numPartitions=4).selectExpr(
            "id AS doc_id", "'the same' AS text"
        )
    )
    assert groups.groupBy("keep_id", "group_size").count().collect() == [
        (19_999, 20_000, 20_000)
    ]
    assert shuffled_counts == [4]


def test_hash_table_resolves_collisions_by_content():
    table = ContentHashTable()
    contents = [b"text %d" % doc_id for doc_id in range(300)]
    for doc_id, content in enumerate(contents):
        assert table.find(7, content) is None
        table.add(DuplicateGroup(doc_id, 7, doc_id, 1, content))
    assert [table.find(7, content).doc_id for content in contents] == list(range(300))


def test_handles_edge_case_rows(spark):
    rows = collect_sorted(exact_duplicates(make_edge_case_documents(spark)))
    assert column(rows, "doc_id") == EDGE_CASE_IDS
    assert column(rows, "keep_id") == [0, *EDGE_CASE_IDS[1:]]
    assert column(rows, "group_size") == [2, 2, 1, 2, 2, 1]
    assert (
        rows[-1]["text_sha256"]
        == hashlib.sha256(VERY_LONG_TEXT.encode().lower()).hexdigest()
    )


def test_rejects_fanout_of_one():
    with pytest.raises(ValueError, match="fanout"):
        ExactDedupConfig(fanout=1)
