"""Detect training documents that contain test items.

Items are split into segments and indexed for BM25. Each document passage is a query that retrieves all segments scoring
above a threshold. Passages overlap by one segment length, so every copied segment is fully contained in some passage.
BM25 ignores word order, so retrieved items are then verified by n-gram overlap with their question and answer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.llm import bm25
from chaindesk.llm.hashing import hash_byte_strings, ngram_hashes
from chaindesk.llm.tables import select_with_doc_id, null_as_empty, text_bytes, utf8
from chaindesk.llm.tasks import map_rows, batch_by_size, row_bytes
from chaindesk.operators.sizing import spread

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, bm25_share double, question_overlap double, answer_overlap double"
_ASCII_SEPARATORS_AS_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection thresholds and search settings.

    Attributes:
        min_overlap: fraction of the question, or of question and answer combined, that must match to count as a leak.
        min_quoted_words: number of consecutive matched words that also counts as a leak, regardless of item length.
        ngram: n-gram size. An item word matches if it is part of an n-gram that also occurs in the document.
        min_item_words: minimum item length. Shorter items are ignored because they match by chance.
        min_bm25_share: fraction of a segment's maximum possible score that a passage needs to retrieve it.
        segment_words: maximum number of words per indexed segment.
        passage_words: number of words per query passage.
        block_entries: number of segments per postings block.
        index_bytes: approximate limit on item text per broadcast index. The corpus is scanned once per index.
    """

    min_overlap: float = 0.6
    min_quoted_words: int = 50
    ngram: int = 3
    min_item_words: int = 6
    min_bm25_share: float = 0.5
    segment_words: int = 32
    passage_words: int = 128
    block_entries: int = 4
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            self.segment_words >= self.passage_words
            or self.ngram > self.min_item_words
            or self.min_bm25_share <= 0
        ):
            raise ValueError(
                "a passage must exceed a segment, an item hold an n-gram, and the BM25 share be positive"
            )


class _Overlap(NamedTuple):
    """Fractions of an item's words matched in a text. The fraction is None for an empty question or answer."""

    is_leak: bool
    deciding: float
    of_question: float | None
    of_answer: float | None


def as_completions(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer``, where the answer is the last quarter of the words."""
    words = F.regexp_extract_all(null_as_empty("text"), F.lit(r"\S+"), 0)
    answer_len = F.floor(F.size(words) / 4).cast("int")
    question_len = F.size(words) - answer_len
    parts = {
        "question": F.slice(words, 1, question_len),
        "answer": F.slice(words, question_len + 1, answer_len),
    }
    return items.select(
        "item_id",
        *(F.array_join(part, " ").alias(name) for name, part in parts.items()),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``bm25_share``, ``question_overlap`` and ``answer_overlap`` for each leak.

    Items have an ``item_id``, a ``question`` and an ``answer``. Words are case-insensitive runs of letters and digits.
    A null question or answer is treated as empty and has a null overlap. Items with a null id are still searched for.
    Null and empty texts never match. Duplicate rows in either input produce duplicate output rows.
    """
    texts = spread(text_bytes(docs))
    items = items.select(
        F.col("item_id").cast("bigint"),
        *(utf8(name).alias(name) for name in ("question", "answer")),
    )
    item_bytes = (
        items.agg(F.sum(F.length("question") + F.length("answer") + 8)).first()[0] or 0
    )
    n_indexes = math.ceil(item_bytes / settings.index_bytes)

    leak_dfs = []
    for shard_id in range(n_indexes):
        shard = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_indexes)) == shard_id
        ).toArrow()
        if index_data := _index_items(shard, settings):
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index_data)
            leak_dfs.append(
                map_rows(
                    texts,
                    partial(_search_texts, shared=broadcast_index, settings=settings),
                    _LEAKS_SCHEMA,
                )
            )
    return (
        reduce(DataFrame.unionByName, leak_dfs)
        if leak_dfs
        else docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` (see ``find_leaks``) for each row with a non-null id."""
    leaks = find_leaks(docs, items, settings)
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct(*leaks.columns[1:]))).alias("leaks")
    )
    flagged = select_with_doc_id(docs).join(leaks_by_doc, "doc_id", "left")
    return flagged.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def hash_normalized_words(texts: list[bytes]) -> list[np.ndarray]:
    """Lowercase each text, split it on whitespace and punctuation, and hash the words."""
    lowercased = pc.utf8_lower(
        pa.array([text.decode(errors="replace") for text in texts], pa.large_string())
    )
    normalized = pc.replace_substring_regex(lowercased, _OTHER_SEPARATORS, " ").cast(
        pa.large_binary()
    )
    return [
        hash_byte_strings(text.translate(_ASCII_SEPARATORS_AS_SPACES).split())
        for text in normalized.to_pylist()
    ]


def _index_items(items: pa.Table, settings: DecontaminationConfig) -> tuple | None:
    """Return the BM25 index, entry-to-item mapping, and each item's id, words and question length, as plain tuples."""
    questions, answers = (
        hash_normalized_words(items[name].to_pylist())
        for name in ("question", "answer")
    )
    valid_items = [
        (item_id, np.concatenate([question, answer]), len(question))
        for item_id, question, answer in zip(
            items["item_id"].to_pylist(), questions, answers, strict=True
        )
        if len(question) + len(answer) >= settings.min_item_words
    ]
    if not valid_items:
        return None
    segments_by_item = [
        np.array_split(words, math.ceil(len(words) / settings.segment_words))
        for _, words, _ in valid_items
    ]
    index = bm25.build_index(
        [segment for segments in segments_by_item for segment in segments],
        settings.block_entries,
    )
    return (
        tuple(index),
        np.repeat(
            np.arange(len(valid_items)),
            [len(segments) for segments in segments_by_item],
        ),
        valid_items,
    )


def _search_texts(
    rows: Iterator[tuple], shared: Broadcast, settings: DecontaminationConfig
) -> Iterator[tuple]:
    index, entry_to_item, items = shared.value
    passage_len = settings.passage_words
    passage_overlap = settings.segment_words
    for batch in batch_by_size(rows, row_bytes):
        words = hash_normalized_words([text for _, text in batch])
        passage_offsets = [
            (row, start)
            for row, text_words in enumerate(words)
            for start in range(
                0,
                max(1, len(text_words) - passage_overlap),
                passage_len - passage_overlap,
            )
        ]
        passages = [
            words[row][start : start + passage_len] for row, start in passage_offsets
        ]

        candidates = defaultdict(list)
        for hits in bm25.search(
            bm25.InvertedIndex(*index), passages, settings.min_bm25_share
        ):
            for query, item, score in zip(
                hits.query, entry_to_item[hits.entry], hits.score, strict=True
            ):
                row, start = passage_offsets[query]
                candidates[row, item].append((start, score))

        for (row, item), hits in candidates.items():
            item_id, item_words, question_len = items[item]
            margin = len(item_words)
            contexts = (
                words[row][max(0, start - margin) : start + passage_len + margin]
                for start in sorted(dict(hits))
            )
            overlaps = (
                _compute_overlap(item_words, question_len, context, settings)
                for context in contexts
            )
            best = max(
                overlaps,
                key=lambda overlap: (
                    overlap.is_leak,
                    overlap.deciding,
                    overlap.of_answer or 0,
                ),
            )
            if best.is_leak:
                yield batch[row][0], item_id, max(
                    score for _, score in hits
                ), best.of_question, best.of_answer


def _compute_overlap(
    item_words: np.ndarray,
    question_len: int,
    text_words: np.ndarray,
    settings: DecontaminationConfig,
) -> _Overlap:
    ngram_matches = np.isin(
        ngram_hashes(item_words, settings.ngram),
        ngram_hashes(text_words, settings.ngram),
    )
    matched = np.convolve(ngram_matches, np.ones(settings.ngram)) > 0
    question_overlap, answer_overlap = (
        part.mean() if len(part) else None
        for part in (matched[:question_len], matched[question_len:])
    )
    question_long_enough = question_len >= 2 * settings.ngram
    overlap_score = max(matched.mean(), question_overlap if question_long_enough else 0)
    longest_match = (
        np.diff(np.flatnonzero(~matched), prepend=-1, append=len(matched)).max() - 1
    )
    is_leak = (
        overlap_score >= settings.min_overlap
        or longest_match >= settings.min_quoted_words
    )
    return _Overlap(is_leak, overlap_score, question_overlap, answer_overlap)
