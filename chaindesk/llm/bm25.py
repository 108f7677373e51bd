"""A BM25 inverted index with batched query evaluation using block-max WAND (Ding and Suel, 2011).

Scores are normalized by each entry's maximum score, reached by a query containing all of its terms, so one threshold
works for both short and long entries. Postings are split into small blocks, each storing its maximum weight. Only
blocks whose summed maxima reach the threshold are scanned, and within them WAND skips from pivot to pivot.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Upper bound on the floating-point error from summing the same weights in a different order.
_ROUNDING_TOLERANCE = 1e-9
# Limit on the number of posting blocks processed per batch.
_BLOCKS_AT_ONCE = 1 << 17


class InvertedIndex(NamedTuple):
    """Postings sorted by term and entry. A term ID is the index of a word's hash in the sorted ``vocabulary``."""

    n_entries: int
    n_blocks: int
    vocabulary: np.ndarray
    keys: np.ndarray  # term * n_entries + entry, for each posting
    weights: np.ndarray
    first_block: (
        np.ndarray
    )  # offset of each term's first block in the three arrays below
    block_number: np.ndarray
    block_max: np.ndarray
    block_start: np.ndarray  # offset of each block's first posting


class Hits(NamedTuple):
    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


def build_index(entries: Sequence[np.ndarray], block_entries: int) -> InvertedIndex:
    """Build an inverted index from entries, each a non-empty array of word hashes."""
    n_entries = len(entries)
    lengths = np.array([len(entry) for entry in entries])
    vocabulary, terms = np.unique(np.concatenate(entries), return_inverse=True)
    keys, term_freq = np.unique(
        terms * n_entries + np.repeat(np.arange(n_entries), lengths), return_counts=True
    )
    term, entry = np.divmod(keys, n_entries)

    doc_freq = np.bincount(term)
    idf = np.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf[term]
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * lengths[entry] / lengths.mean()))
    )
    weights /= np.bincount(entry, weights)[entry]

    n_blocks = -(-n_entries // block_entries)
    block = entry // block_entries
    starts = _run_starts(term * n_blocks + block)
    first_block = np.searchsorted(term[starts], np.arange(len(vocabulary) + 1))
    block_max = np.maximum.reduceat(weights, starts)
    return InvertedIndex(
        n_entries,
        n_blocks,
        vocabulary,
        keys,
        weights,
        first_block,
        block[starts],
        block_max,
        np.append(starts, len(keys)),
    )


def search(
    index: InvertedIndex, queries: Sequence[np.ndarray], threshold: float
) -> Iterator[Hits]:
    """Yield all query-entry pairs scoring at least ``threshold``, which must be positive.

    Each query is an array of word hashes.
    """
    word_hashes = np.concatenate(queries)
    terms = np.searchsorted(index.vocabulary, word_hashes)
    in_vocabulary = index.vocabulary.take(terms, mode="clip") == word_hashes
    query_ids = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    pairs = np.sort(query_ids[in_vocabulary] << 32 | terms[in_vocabulary])
    pairs = pairs[_run_starts(pairs)]
    query, term = pairs >> 32, pairs & 0xFFFFFFFF

    n_blocks = np.diff(index.first_block)[term]
    batch_ids = (
        np.cumsum(np.bincount(query, n_blocks, len(queries)) + index.n_blocks)
        // _BLOCKS_AT_ONCE
    )
    for batch in np.split(np.arange(len(pairs)), _run_starts(batch_ids[query]))[1:]:
        query_offset = query[batch[0]]
        blocks = _concat_ranges(index.first_block[term[batch]], n_blocks[batch])
        groups = (
            np.repeat((query[batch] - query_offset) * index.n_blocks, n_blocks[batch])
            + index.block_number[blocks]
        )
        is_candidate = (
            np.bincount(groups, index.block_max[blocks])
            >= threshold - _ROUNDING_TOLERANCE
        )[groups]
        for group, entry, score in _wand(
            index, groups[is_candidate], blocks[is_candidate], threshold
        ):
            yield Hits(query_offset + group // index.n_blocks, entry, score)


def _wand(
    index: InvertedIndex, groups: np.ndarray, blocks: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Run vectorized WAND across all groups, where a group is one query's cursors over one block of entries.

    With a group's cursors sorted by entry, the pivot is the first entry whose cumulative score upper bound reaches the
    threshold. No earlier entry can qualify, so the cursors advance to the pivot, which is then scored.
    """
    cursors = index.block_start[blocks]
    while len(groups):
        entries = index.keys[cursors] % index.n_entries
        order = np.argsort(groups * index.n_entries + entries)
        groups = groups[order]
        blocks = blocks[order]
        cursors = cursors[order]
        entries = entries[order]
        starts = _run_starts(groups)
        sizes = np.diff(starts, append=len(groups))

        upper_bounds = np.cumsum(index.block_max[blocks])
        upper_bounds -= np.repeat(
            upper_bounds[starts] - index.block_max[blocks[starts]], sizes
        )
        pivots = np.minimum.reduceat(
            np.where(
                upper_bounds >= threshold - _ROUNDING_TOLERANCE,
                entries,
                index.n_entries,
            ),
            starts,
        )
        skip = np.maximum(np.repeat(pivots, sizes) - entries, 0)
        is_active = np.repeat(pivots < index.n_entries, sizes)
        cursors[is_active] = np.searchsorted(
            index.keys, (index.keys[cursors] + skip)[is_active]
        )

        ends = index.block_start[blocks + 1]
        on_pivot = (
            is_active
            & (cursors < ends)
            & (
                index.keys.take(cursors, mode="clip") % index.n_entries
                == np.repeat(pivots, sizes)
            )
        )
        scores = np.add.reduceat(
            index.weights.take(cursors, mode="clip") * on_pivot, starts
        )
        if (is_hit := scores >= threshold - _ROUNDING_TOLERANCE).any():
            yield groups[starts[is_hit]], pivots[is_hit], np.minimum(
                scores[is_hit], 1.0
            )
        cursors += on_pivot
        has_next = is_active & (cursors < ends)
        groups = groups[has_next]
        blocks = blocks[has_next]
        cursors = cursors[has_next]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts + lengths - ends, lengths) + np.arange(ends[-1])
