"""Pack document pieces into as few training sequences as possible without splitting them further.

Packing uses only piece lengths. Pieces are hash-partitioned into pools of bounded size, each an unbiased sample of the
length distribution, and each pool is packed independently by ``bins.pack_bins``. Underfull sequences are then
redistributed into new pools and repacked for as long as this reduces the sequence count.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.columns import all_not_null
from chaindesk.llm import bins
from chaindesk.llm.tasks import repartition_for_compute
from chaindesk.sources.scratch import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "length"]
_PLACEMENT_SCHEMA = "doc_id bigint, piece int, length bigint, sequence_id bigint, offset bigint, fill bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and limits on the bin packing search.

    Attributes:
        max_tokens: maximum number of tokens per sequence.
        pool_pieces: approximate maximum number of pieces per pool.
        max_passes: maximum number of packing passes.
    """

    max_tokens: int = 4096
    pool_pieces: int = 5000
    max_passes: int = 4


def pack_pieces(
    pieces: DataFrame, settings: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Expects ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``max_tokens``, as produced by ``token_pieces``.
    Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Ties in
    length are broken by id, so the result does not depend on partitioning. Pieces are deduplicated on the three
    required columns, and rows with a null in any of them are dropped.
    """
    inputs = materialize(
        pieces.filter(all_not_null(*_PIECE_COLUMNS)).drop("sequence_id", "offset")
    )
    n_pending, n_invalid = inputs.agg(
        F.count("*"), F.count_if(~F.col("length").between(1, settings.max_tokens))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces are empty or longer than {settings.max_tokens} tokens"
        )
    pending = (
        inputs.select(*_PIECE_COLUMNS)
        .distinct()
        .withColumn("sequence_id", F.lit(None).cast("bigint"))
    )
    n_sequences, first_id, completed = math.inf, 0, []
    is_underfull = F.col("fill") < settings.max_tokens
    is_first_piece = F.col("offset") == 0

    for _ in range(settings.max_passes):
        n_pools = max(1, math.ceil(n_pending / settings.pool_pieces))
        packed = materialize(
            _pack_pools(pending, n_pools, first_id, settings.max_tokens)
        )
        completed.append(packed.filter(~is_underfull))
        pending = packed.filter(is_underfull)
        stats = packed.agg(
            F.count_if(is_first_piece).alias("sequences"),
            F.count_if(is_first_piece & is_underfull).alias("underfull"),
            F.count_if(is_underfull).alias("waiting"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("tokens"),
            F.max("sequence_id").alias("last_id"),
        ).first()
        min_sequences = math.ceil(stats.tokens / settings.max_tokens)
        if n_pools == 1 or stats.sequences in (min_sequences, n_sequences):
            break
        n_pending = stats.waiting
        n_sequences = stats.underfull
        first_id = stats.last_id + 1

    placements = reduce(DataFrame.unionByName, completed, pending)
    return (
        inputs.repartition(*_PIECE_COLUMNS)
        .dropDuplicates(_PIECE_COLUMNS)
        .join(placements.drop("fill"), _PIECE_COLUMNS)
    )


def _pack_pools(
    pieces: DataFrame, n_pools: int, first_id: int, capacity: int
) -> DataFrame:
    """Pack each pool into sequences with ids starting at ``first_id``. Pieces of an existing sequence share a pool."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in _PIECE_COLUMNS])
        initial_bins = (
            None if pool["sequence_id"].null_count else pool["sequence_id"].to_pylist()
        )
        bin_ids = np.unique(
            bins.pack_bins(pool["length"].to_pylist(), capacity, initial_bins),
            return_inverse=True,
        )[1]

        order = np.argsort(bin_ids, kind="stable")
        pool, bin_ids = pool.take(order), bin_ids[order]
        lengths = pool["length"].to_numpy()
        bin_sizes = np.bincount(bin_ids, lengths).astype(np.int64)
        placements = {
            "sequence_id": first_id + bin_ids * n_pools + pool["pool"][0].as_py(),
            "offset": np.cumsum(lengths)
            - lengths
            - (np.cumsum(bin_sizes) - bin_sizes)[bin_ids],
            "fill": bin_sizes[bin_ids],
        }
        return pa.table({**{name: pool[name] for name in _PIECE_COLUMNS}, **placements})

    pool_hash = F.when(
        F.col("sequence_id").isNull(), F.xxhash64(*_PIECE_COLUMNS)
    ).otherwise(F.xxhash64("sequence_id"))
    pooled = pieces.select(
        *_PIECE_COLUMNS, "sequence_id", F.pmod(pool_hash, F.lit(n_pools)).alias("pool")
    )
    return (
        repartition_for_compute(pooled, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids_expr = (
        "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
