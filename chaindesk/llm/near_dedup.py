"""Near-duplicate detection with HyperMinHash, verified against full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The representatives' sketches are bucketed by LSH banding. Overlapping buckets are merged into *neighbourhoods*, so
   a pair that shares many bands is still compared only about once.
3. Neighbourhoods too large for one block are split without losing matches, as described in the ``crowds`` module.
4. The rest are compared in *tiles* (pairs of blocks), so no edge is lost at any bucket size. Sketches prune most pairs
   and full sets verify the others. Connected pairs are skipped, and a tile emits at most one edge per document.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.llm import hyperminhash
from chaindesk.llm.components import connected_components
from chaindesk.llm.crowds import (
    find_oversized_neighbourhoods,
    split_oversized_neighbourhoods,
)
from chaindesk.llm.hashing import hash_byte_strings, ngram_hashes
from chaindesk.llm.tables import text_bytes
from chaindesk.llm.tasks import (
    repartition_for_compute,
    map_rows,
    batch_by_size,
    row_bytes,
)
from chaindesk.operators.sizing import prepare_for_skew_join, spread
from chaindesk.sources.scratch import materialize

# Per-document overhead added to its shingle count, which also caps the number of short documents in a block.
_DOCUMENT_WEIGHT = 1000
_BITMAP_FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter text produces a single shingle of all its words.
        min_percent: minimum Jaccard similarity of shingle sets, in percent, for two documents to match.
        band_size: number of registers per LSH band. Lower thresholds need smaller bands.
        miss_chance: false negative probability of banding for a pair exactly at the threshold.
        block_shingles: approximate maximum number of shingles per block. A task holds two blocks at a time.
        max_splits: maximum rounds of splitting oversized neighbourhoods before comparing all their block pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_size: int = 4
    miss_chance: float = 1e-7
    block_shingles: int = 1_000_000
    max_splits: int = 4

    def __post_init__(self) -> None:
        if hyperminhash.NUM_REGISTERS % self.band_size or not self.shared_bands:
            raise ValueError(
                "band_size must be a power of two, and small enough for min_percent and miss_chance"
            )

    @property
    def shared_bands(self) -> int:
        return hyperminhash.min_shared_bands(
            self.min_percent / 100, self.band_size, self.miss_chance
        )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. The text is ASCII-lowercased and split on ASCII whitespace."""
    word_hashes = hash_byte_strings(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(ngram_hashes(word_hashes, min(shingle_words, len(word_hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in its component) and ``kept``.

    The similarity threshold is inclusive. Null, empty and whitespace-only texts have no shingles and never match.
    Duplicate input rows produce duplicate output rows. Rows with a null id are dropped.
    """
    texts = text_bytes(docs)
    schema = "doc_id bigint, n_shingles bigint, set_digest binary, bands array<bigint>"
    sketches = materialize(
        map_rows(spread(texts), partial(_sketch_texts, settings=settings), schema)
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest")

    members = _candidate_neighbourhoods(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")),
        settings,
    )
    roots = connected_components(
        _find_verified_edges(members, texts, settings), "doc_id", "label"
    )

    representatives = prepare_for_skew_join(
        by_digest.agg(F.min("doc_id").alias("node"))
    )
    labelled = sketches.join(
        representatives.join(roots, "node", "left"), "set_digest", "left"
    )
    component_id = F.coalesce("root", "node", "doc_id")
    is_canonical = (component_id == F.col("doc_id")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def _sketch_texts(rows: Iterator[tuple], settings: NearDedupConfig) -> Iterator[tuple]:
    for batch in batch_by_size(
        rows, lambda row: row_bytes(row) + hyperminhash.NUM_REGISTERS
    ):
        shingle_sets = [shingle_set(text, settings.shingle_words) for _, text in batch]
        bands = hyperminhash.band_keys(
            hyperminhash.build_sketches(shingle_sets), settings.band_size
        )
        for (doc_id, _), shingles, keys in zip(batch, shingle_sets, bands, strict=True):
            yield doc_id, len(shingles), hashlib.sha256(shingles).digest()[:16], keys


def _candidate_neighbourhoods(
    doc_bands: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return (``hood``, ``doc_id``) rows such that any two documents sharing enough bands share a neighbourhood.

    Similar documents share at least ``shared_bands`` buckets, so each can skip its ``shared_bands - 1`` largest buckets
    and still have one in common. This avoids grouping documents that only share a frequent passage.
    """
    entries = doc_bands.select("doc_id", F.explode_outer("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    buckets_by_size = F.sort_array(F.collect_list(F.struct("size", "bucket", "leader")))
    retained_leaders = F.slice(
        F.col("buckets.leader"), 1, F.size("buckets") - (settings.shared_bands - 1)
    )
    candidates = materialize(
        entries.join(prepare_for_skew_join(buckets.filter("size > 1")), "bucket")
        .groupBy("doc_id")
        .agg(buckets_by_size.alias("buckets"))
        .filter(F.size("buckets") >= settings.shared_bands)
        .select("doc_id", F.array_distinct(retained_leaders).alias("leaders"))
    )
    # Map each bucket's leader (lowest id) to its own lowest leader, so all bucket members share a neighbourhood.
    parents = candidates.select(
        F.col("doc_id").alias("leader"), F.array_min("leaders").alias("home")
    )
    doc_leaders = candidates.select(
        "doc_id", F.explode("leaders").alias("leader")
    ).join(parents, "leader", "left")
    return materialize(
        doc_leaders.select(
            F.coalesce("home", "leader").alias("hood"), "doc_id"
        ).distinct()
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return (``doc_id``, ``label``) edges that form the same connected components as all similar pairs would."""

    def compute_shingle_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, neighbourhood_id, text in rows:
            shingles = shingle_set(text, settings.shingle_words)
            if len(shingles):
                yield neighbourhood_id, doc_id, doc_id, len(
                    shingles
                ) + _DOCUMENT_WEIGHT, shingles.view(np.int64)

    schema = "hood bigint, doc_id bigint, label bigint, weight bigint, shingles array<bigint>"
    sets = materialize(
        map_rows(
            members.join(_prefilter_member_texts(texts, members), "doc_id"),
            compute_shingle_sets,
            schema,
        )
    )
    oversized = find_oversized_neighbourhoods(sets, settings.block_shingles)
    edges = []
    tiles = []
    while len(edges) < settings.max_splits and not oversized.isEmpty():
        split = split_oversized_neighbourhoods(
            sets, oversized, settings.min_percent, settings.block_shingles
        )
        edges.append(split.links)
        tiles.append(
            _replicate_to_block_pairs(
                sets.join(split.split_hoods, "hood", "left_anti"), oversized
            )
        )
        sets = split.parts
        oversized = find_oversized_neighbourhoods(split.parts, settings.block_shingles)
    tile_edges = _compare_tiles(
        reduce(
            DataFrame.unionByName, tiles, _replicate_to_block_pairs(sets, oversized)
        ),
        settings,
    )
    return reduce(DataFrame.unionByName, edges, materialize(tile_edges))


def _prefilter_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Filter texts with a fixed-size bitmap of member ids to avoid shuffling non-members. May keep false positives."""
    bit = f"pmod(xxhash64(doc_id), {_BITMAP_FILTER_BITS})"
    bitmap = members.groupBy(F.expr(f"{bit} div 64 AS word")).agg(
        F.expr(f"bit_or(1L << int({bit} % 64)) AS bits")
    )
    return texts.join(
        F.broadcast(bitmap),
        F.expr(f"word = {bit} div 64 AND getbit(bits, {bit} % 64) = 1"),
        "left_semi",
    )


def _replicate_to_block_pairs(
    shingle_sets: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Replicate each member to every (``row``, ``column``) block pair that includes its own ``block``."""
    n_blocks = F.coalesce("blocks", F.lit(1))
    block = F.col("block")
    return (
        shingle_sets.join(oversized, "hood", "left")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"row": F.least(block, "partner"), "column": F.greatest(block, "partner")}
        )
        .select("hood", "row", "column", "block", "label", "shingles")
    )


def _compare_tiles(tiles: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return an edge from each label (as ``doc_id``) to the lowest ``label`` connected to it within its tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]
        ]
        labels, block, row, column = (
            tile[name].to_numpy() for name in ("label", "block", "row", "column")
        )
        new_labels = connect_similar(
            shingle_sets, labels, block == row, block == column, settings
        )
        return pa.table(
            {
                "doc_id": labels[new_labels != labels],
                "label": new_labels[new_labels != labels],
            }
        )

    keys = ("hood", "row", "column")
    return (
        repartition_for_compute(tiles, *keys)
        .groupBy(*keys)
        .applyInArrow(compare_tile, "doc_id bigint, label bigint")
    )


def connect_similar(
    shingle_sets: list[np.ndarray],
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    settings: NearDedupConfig,
) -> np.ndarray:
    """Merge the labels of similar sets across the ``left`` and ``right`` masks, comparing each pair at most once."""
    labels, unvisited = labels.copy(), right.copy()
    registers = hyperminhash.build_sketches(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for i in np.flatnonzero(left):
        unvisited[i], size = False, sizes[i]
        passes_size_filter = 100 * np.minimum(
            sizes, size
        ) >= settings.min_percent * np.maximum(sizes, size)
        candidates = np.flatnonzero(
            unvisited & passes_size_filter & (labels != labels[i])
        )
        if len(candidates):
            estimates = hyperminhash.estimate_jaccard(
                registers[i], size, registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                hyperminhash.may_reach_similarity(
                    *estimates, settings.min_percent / 100
                )
            ]
        if len(candidates):
            n_shared = _intersection_sizes(
                shingle_sets[i], [shingle_sets[j] for j in candidates]
            )
            matches = candidates[
                100 * n_shared
                >= settings.min_percent * (size + sizes[candidates] - n_shared)
            ]
            labels_to_merge = labels[np.append(matches, i)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _intersection_sizes(
    shingles: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    candidate_shingles = np.concatenate(candidate_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, candidate_sets[:-1])]), dtype=np.int64
    )
