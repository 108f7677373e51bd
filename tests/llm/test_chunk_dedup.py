from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from chaindesk.llm import jobs
from chaindesk.llm.chunk_dedup import (
    GEAR,
    ChunkingConfig,
    cut_points,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    DUPLICATE_TEXT,
    VERY_LONG_TEXT,
    column,
    documents,
    collect_sorted,
    make_edge_case_documents,
    random_text,
    read_rows,
)


def split_into_chunks(text):
    data = text.encode()
    return [data[start:end] for start, end in pairwise(cut_points(data))]


def find_duplicate_runs(texts):
    """Yield each text's byte ranges for long runs of previously seen chunks, comparing chunks by raw content."""
    seen = set()
    for text in texts:
        flagged_chunks, runs, offset = [], [], 0
        for chunk in split_into_chunks(text):
            flagged_chunks.append((chunk in seen, len(chunk)))
            seen.add(chunk)
        for is_duplicate, run in groupby(flagged_chunks, lambda entry: entry[0]):
            start = offset
            offset = offset + sum(size for _, size in run)
            if is_duplicate and offset - start >= ChunkingConfig().min_passage_bytes:
                runs.append((start, offset))
        yield runs


def test_gear_hashes_match_reference_recurrence():
    data = Random(0).randbytes(500)
    state = 0
    expected = []
    for byte in data:
        expected.append(state := ((state << 1) + int(GEAR[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    "text",
    ["", "é", "a" * 1000, "字😀" * 500, random_text(Random(1), 2000)],
    ids=lambda text: text[:2],
)
def test_chunks_cover_text_and_respect_character_boundaries_and_max_size(text):
    chunks = split_into_chunks(text)
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert all(0 < len(chunk) <= ChunkingConfig().max_bytes for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(Random(2), 3000)
    original_chunks = set(split_into_chunks(text))
    for offset in range(0, len(text), 997):
        assert (
            len(
                original_chunks
                - set(split_into_chunks(f"{text[:offset]}+{text[offset:]}"))
            )
            <= 4
        )


@pytest.mark.parametrize("word", ["of ", "the ", "De ", "again ", "字"])
def test_chunking_of_repetitive_text_is_independent_of_prefix(word):
    random = Random(6)
    assert (
        len(
            {
                split_into_chunks(f"{random_text(random, 12)} {word * 80}")[-2]
                for _ in range(50)
            }
        )
        == 1
    )


def test_unmatched_passage_edges_stay_within_max_edge_bytes():
    random, unmatched_bytes = Random(7), []
    for _ in range(1000):
        passage = random_text(random, 51)
        left, right = (
            set(
                split_into_chunks(
                    f"{random_text(random, 20)} {passage} {random_text(random, 20)}"
                )
            )
            for _ in range(2)
        )
        unmatched_bytes.append(len(passage.encode()) - sum(map(len, left & right)))
    assert max(unmatched_bytes) <= ChunkingConfig().max_edge_bytes < 160


def test_rejects_max_bytes_too_small_for_utf8_character():
    with pytest.raises(ValueError, match="max_bytes"):
        ChunkingConfig(max_bytes=3)


def test_job_matches_single_pass_reference(spark, recorded_dir):
    texts = column(
        sorted(read_rows(recorded_dir, "documents"), key=lambda row: row["doc_id"]),
        "text",
    )
    rows = collect_sorted(jobs.substring_dedup(spark, recorded_dir))
    assert sum(column(rows, "removed_bytes")) > 0
    for row, text, runs in zip(rows, texts, find_duplicate_runs(texts), strict=True):
        remaining = bytearray(text.encode())
        for span, (start, end) in reversed(
            list(zip(row["removed_spans"], runs, strict=True))
        ):
            assert start <= span["start"] < span["end"] <= end
            assert (
                len(remaining[start : span["start"]].split())
                <= 1
                >= len(remaining[span["end"] : end].split())
            )
            del remaining[span["start"] : span["end"]]
        assert (row["text"], row["removed_bytes"]) == (
            remaining.decode(),
            len(text.encode()) - len(remaining),
        )


def test_detects_fifty_word_passages_at_any_offset_and_preserves_clean_texts(spark):
    random = Random(3)
    passages = [random_text(random, 51) for _ in range(200)]
    with_passages = [
        f"{random_text(random, random.randint(1, 60))} {passage} {random_text(random, 20)}"
        for passage in passages * 2
    ]
    clean = [
        f"{random_text(random, 200)} all rights are reserved by the makers of this page"
        for _ in range(200)
    ]
    rows = collect_sorted(
        remove_repeated_passages(documents(spark, with_passages + clean))
    )
    assert column(rows, "has_repeat") == [True] * 400 + [False] * 200
    assert column(rows[:200] + rows[400:], "text") == with_passages[:200] + clean
    for row, text in zip(rows[200:400], with_passages[200:], strict=True):
        assert row["removed_bytes"] > 0
        assert set(row["text"].split()) <= set(text.split())
    assert sum(column(rows, "removed_bytes")) > 0.75 * len("".join(passages).encode())


def test_keeps_only_first_occurrence_of_passage_shared_by_all_texts(spark):
    random = Random(4)
    passage = random_text(random, 80)
    rows = collect_sorted(
        remove_repeated_passages(
            documents(
                spark, [f"{random_text(random, 9)} {passage}" for _ in range(1000)]
            )
        )
    )
    assert [row["removed_bytes"] > 300 for row in rows] == [False] + [True] * 999


def test_handles_edge_case_rows(spark):
    rows = collect_sorted(
        remove_repeated_passages(
            make_edge_case_documents(spark, f"{VERY_LONG_TEXT} {DUPLICATE_TEXT}")
        )
    )
    assert column(rows, "doc_id") == EDGE_CASE_IDS
    assert column(rows[:5], "text") == [
        "",
        "",
        " \t\r\n ",
        DUPLICATE_TEXT,
        DUPLICATE_TEXT,
    ]
    assert rows[-1]["text"].startswith(VERY_LONG_TEXT)
    assert rows[-1]["removed_bytes"] > 0.8 * len(DUPLICATE_TEXT)


def test_span_removal_does_not_affect_other_texts_with_same_id(spark):
    unique_text = random_text(Random(5), 200)
    docs = documents(
        spark,
        [
            DUPLICATE_TEXT,
            {"doc_id": 1, "text": DUPLICATE_TEXT},
            {"doc_id": 1, "text": unique_text},
        ],
    )
    assert column(
        collect_sorted(remove_repeated_passages(docs), "doc_id", "text"), "text"
    ) == [DUPLICATE_TEXT, "", unique_text]
