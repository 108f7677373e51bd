"""Remove repeated passages using content-defined chunking.

A gear rolling hash splits each text into chunks of about 30 bytes. A chunk boundary depends only on the few bytes
around it, so a passage is chunked the same way at any offset, and an insertion changes only nearby chunks. Chunks are
deduplicated by digest, and a long enough run of duplicate chunks counts as a repeated passage. Because this requires
several consecutive chunks, neither a common phrase nor a random 64-bit digest collision causes a removal.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.llm.hashing import hash_byte_strings, mix64
from chaindesk.llm.tables import text_bytes
from chaindesk.llm.tasks import (
    sort_partitions_by_id,
    map_rows,
    batch_by_size,
    row_bytes,
    iter_rows,
)
from chaindesk.operators.sizing import spread

# Each step shifts the hash by one bit, so its bit width is also the rolling window size in bytes.
_HASH_BITS = 16
GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
# Bytes of text per batch for map-side chunk deduplication, before the shuffle.
_COMBINE_BATCH_BYTES = 32 << 20

_LONGEST_CHARACTER, _LONGEST_WORD = 4, 32
_REST_OF_WORD = re.compile(rb"\S{0,%d}\s" % _LONGEST_WORD)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunking and repeated-passage detection.

    Attributes:
        cut_bits: number of leading zero bits in the hash that marks a candidate cut point.
        min_bytes: minimum distance from the previous candidate for a cut point to be accepted.
        max_bytes: maximum chunk size. Longer chunks are split at the minimum hash.
        min_passage_bytes: minimum length of a run of duplicate chunks to remove. A passage that is longer by
            ``max_edge_bytes`` is guaranteed to contain such a run.
    """

    cut_bits: int = 4
    min_bytes: int = 12
    max_bytes: int = 64
    min_passage_bytes: int = 100

    def __post_init__(self) -> None:
        if self.max_bytes < _LONGEST_CHARACTER:
            raise ValueError("max_bytes must leave room for a whole character")

    @property
    def max_edge_bytes(self) -> int:
        """Maximum total bytes at the ends of a non-periodic passage whose chunking depends on the surrounding text."""
        return _HASH_BITS + self.min_bytes + 2 * self.max_bytes


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` after each byte, using doubling instead of a per-byte loop."""
    hashes, shift = GEAR.take(data), 1
    while shift < _HASH_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def cut_points(text: bytes, chunking: ChunkingConfig = ChunkingConfig()) -> np.ndarray:
    """Return each chunk's starting byte offset, followed by the text length. Cuts never split a UTF-8 character."""
    data = np.frombuffer(text, np.uint8)
    # Hash of the bytes preceding each offset. Offsets inside a character get a sentinel larger than any hash.
    hash_before = np.full(len(data), 1 << _HASH_BITS, np.int32)
    np.copyto(hash_before[1:], gear_hashes(data[:-1]), where=data[1:] & 0xC0 != 0x80)
    candidates = np.append(
        0, np.flatnonzero(hash_before < 1 << (_HASH_BITS - chunking.cut_bits))
    )
    accepted = candidates[1:][candidates[1:] - candidates[:-1] >= chunking.min_bytes]
    cuts = np.concatenate([[0], accepted, [len(text)]]) if text else candidates
    return np.sort(
        np.append(
            cuts,
            np.fromiter(
                _fallback_cut_points(cuts, hash_before, chunking.max_bytes), cuts.dtype
            ),
        )
    )


def _fallback_cut_points(
    cuts: np.ndarray, hash_before: np.ndarray, window_size: int
) -> Iterator[int]:
    """Yield a cut at the minimum hash of each window without one, using robust winnowing (Schleimer et al., 2003).

    Unlike fixed-size cuts, these are content-defined. A cut stays selected until a lower hash enters the window or
    the cut leaves it, so periodic text splits into equal chunks rather than tiny ones.
    """
    oversized = np.flatnonzero(cuts[1:] - cuts[:-1] > window_size)
    for offset, end in zip(
        cuts[oversized].tolist(), cuts[oversized + 1].tolist(), strict=True
    ):
        min_hash = 0
        while len(
            lookahead := hash_before[offset + 1 : min(offset + window_size + 1, end)]
        ):
            if (
                lookahead[first_lower := int((lookahead < min_hash).argmax())]
                < min_hash
            ):
                offset += 1 + first_lower
            elif len(lookahead) == window_size:
                offset += window_size - int(lookahead[::-1].argmin())
            else:
                break
            min_hash = hash_before[offset]
            yield offset


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove repeated passages within and across documents, keeping the first occurrence by id and then offset.

    Returns ``doc_id``, ``has_repeat``, ``shared_bytes``, ``removed_bytes``, ``removed_spans`` and ``text`` for each
    row. The ends of a removed passage are kept up to the nearest chunk and word boundary. ``has_repeat`` and
    ``shared_bytes`` also count first occurrences. Spans are end-exclusive UTF-8 byte offsets into the original text.

    Null and empty texts are returned as empty strings. Duplicate input rows produce duplicate output rows and do not
    cause removals from each other. Rows with a null id are dropped.
    """
    texts = text_bytes(docs)
    chunks = sort_partitions_by_id(spread(texts)).mapInArrow(
        partial(_chunk_texts, chunking=chunking),
        "digest bigint, doc_id bigint, start int, size int, is_later boolean, has_later boolean",
    )
    # Salt the duplicates already found map-side with their doc_id, so hot digests do not skew the window partitions.
    salt = F.when(F.col("is_later"), F.col("doc_id"))
    digest_window = Window.partitionBy("digest", "lane").orderBy("doc_id", "start")
    flagged_chunks = chunks.withColumn("lane", salt).withColumns(
        {
            "is_later": F.col("is_later") | (F.rank().over(digest_window) > 1),
            "has_later": F.col("has_later")
            | F.lead("start").over(digest_window).isNotNull(),
        }
    )
    shared_chunks = F.sort_array(
        F.collect_list(F.struct("start", "size", "digest", "is_later"))
    )
    chunks_by_doc = (
        flagged_chunks.filter("is_later OR has_later")
        .groupBy("doc_id")
        .agg(shared_chunks.alias("chunks"))
    )
    return map_rows(
        texts.join(chunks_by_doc, "doc_id", "left").select(
            "doc_id",
            "text",
            "chunks.start",
            "chunks.size",
            "chunks.digest",
            "chunks.is_later",
        ),
        partial(_remove_passages, min_bytes=chunking.min_passage_bytes),
        "doc_id bigint, has_repeat boolean, shared_bytes bigint, removed_bytes bigint, "
        "removed_spans array<struct<start: bigint, end: bigint>>, text string",
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks and flag duplicates within each combine batch. The input must be sorted by id."""
    for batch in batch_by_size(iter_rows(batches), row_bytes, _COMBINE_BATCH_BYTES):
        ids, texts = zip(*batch, strict=True)
        cuts = [cut_points(text, chunking).astype(np.int32) for text in texts]
        digest = np.concatenate(
            [
                _hash_spans(text, pairwise(offsets.tolist()))
                for text, offsets in zip(texts, cuts, strict=True)
            ]
        )
        doc_id = np.repeat(ids, [len(offsets) - 1 for offsets in cuts])
        start = np.concatenate([offsets[:-1] for offsets in cuts])
        end = np.concatenate([offsets[1:] for offsets in cuts])

        _, first_indices, inverse, counts = np.unique(
            digest, return_index=True, return_inverse=True, return_counts=True
        )
        is_later = (doc_id != doc_id[first_indices][inverse]) | (
            start != start[first_indices][inverse]
        )
        columns = {
            "digest": digest,
            "doc_id": doc_id,
            "start": start,
            "size": end - start,
        }
        yield from pa.table(
            {**columns, "is_later": is_later, "has_later": counts[inverse] > 1}
        ).to_batches(1 << 16)


def _hash_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    return hash_byte_strings([text[start:end] for start, end in spans]).view(np.int64)


def _remove_passages(rows: Iterator[tuple], min_bytes: int) -> Iterator[tuple]:
    for doc_id, text, starts, sizes, digests, is_later in rows:
        shared_spans, removed_spans = [], []
        if starts:
            spans = np.column_stack([starts, np.add(starts, sizes)])
            # Different texts may share an id, so only remove chunks whose digest matches this text.
            digest_matches = _hash_spans(text, spans.tolist()) == digests
            shared_spans = _merge_spans(spans[digest_matches], min_bytes)
            trimmed = (
                _trim_to_word_boundaries(text, *run)
                for run in _merge_spans(spans[digest_matches & is_later], min_bytes)
            )
            removed_spans = [(start, end) for start, end in trimmed if start < end]
        boundaries = [
            0,
            *(offset for span in removed_spans for offset in span),
            len(text),
        ]
        remaining = b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        shared_bytes = sum(end - start for start, end in shared_spans)
        yield doc_id, bool(shared_spans), shared_bytes, len(text) - len(
            remaining
        ), removed_spans, remaining.decode(errors="replace")


def _merge_spans(spans: np.ndarray, min_bytes: int) -> list[tuple[int, int]]:
    """Merge contiguous sorted spans and return those at least ``min_bytes`` long."""
    if not len(spans):
        return []
    gaps = np.flatnonzero(spans[1:, 0] > spans[:-1, 1])
    starts = spans[np.append(0, gaps + 1), 0].tolist()
    ends = spans[np.append(gaps, -1), 1].tolist()
    return [
        (start, end)
        for start, end in zip(starts, ends, strict=True)
        if end - start >= min_bytes
    ]


def _trim_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span so it does not split a word. Spans in scripts written without spaces are unchanged."""
    if start > 0 and (word := _REST_OF_WORD.match(text, start - 1)):
        start = word.end()
    if end < len(text) and (
        word := _REST_OF_WORD.match(text[max(0, end - _LONGEST_WORD - 1) : end][::-1])
    ):
        end -= word.end() - 1
    return start, end
