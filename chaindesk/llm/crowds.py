"""Split oversized neighbourhoods of similar sets into small partitions without losing any similar pair.

A neighbourhood's *core* is the set of shingles present in most of its members. Each member is represented by its
symmetric *difference* from the core: extra shingles first, then missing ones. For a threshold of ``p`` percent, its
*excess* is ``(100 + p) * |difference| - (100 - p) * |set|``. Two members are similar if and only if

    2 * (100 + p) * |shared difference| >= the sum of their excesses.

Members whose excess plus the neighbourhood's minimum excess is at most zero are therefore linked directly (``is_tied``)
to the minimum-excess member and need no pairwise comparison. Any other similar pair has overlapping differences and, by
prefix filtering, shares one of their first few shingles. A neighbourhood of near-duplicates, or of texts that share one
passage, is thus processed in linear time.

Each member has a ``hood`` (neighbourhood id), a ``doc_id``, a ``label``, a ``weight`` and sorted ``shingles``. Members
with the same label are known to be connected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.sources.scratch import materialize

# Members sampled to estimate the core. Any core gives the same links; a representative one minimises partition size.
_CORE_SAMPLE_SIZE = 31
# Partitions can often be split further, so a split may initially cost this multiple of the unsplit neighbourhood.
_MAX_COST_RATIO = 2


class NeighbourhoodSplit(NamedTuple):
    links: DataFrame  # each directly linked ``doc_id`` and its target ``label``
    parts: DataFrame  # members still to be compared, with each partition as its own ``hood``
    split_hoods: DataFrame  # neighbourhoods replaced by ``parts``


def _block_count(block_shingles: int) -> Column:
    return F.least(F.count("*"), F.ceil(F.sum("weight") / block_shingles))


def _shuffle_cost(block_shingles: int) -> Column:
    """Return the number of shingles shuffled to compare all pairs of blocks."""
    return F.sum("weight").cast("double") * _block_count(block_shingles)


def find_oversized_neighbourhoods(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return each ``hood`` larger than one block, with its number of ``blocks`` and all-pairs comparison ``cost``."""
    sizes = members.groupBy("hood").agg(
        _block_count(block_shingles).alias("blocks"),
        _shuffle_cost(block_shingles).alias("cost"),
    )
    return materialize(sizes.filter("blocks > 1"))


def split_oversized_neighbourhoods(
    members: DataFrame, oversized: DataFrame, min_percent: int, block_shingles: int
) -> NeighbourhoodSplit:
    """Split each oversized neighbourhood whose partitions cost at most ``_MAX_COST_RATIO`` times its unsplit cost."""
    with_diffs = materialize(
        _with_core_differences(
            materialize(members.join(oversized, "hood", "left_semi")), min_percent
        )
    )
    min_excess = materialize(
        with_diffs.groupBy("hood").agg(
            F.min(F.struct("excess", "label")).alias("least")
        )
    )
    flagged = with_diffs.join(min_excess, "hood").withColumn(
        "is_tied", F.expr("excess + least.excess <= 0")
    )
    flagged = flagged.withColumn("label", F.expr("if(is_tied, least.label, label)"))

    assignments = materialize(_assign_partitions(flagged, min_percent))
    partition_costs = (
        assignments.groupBy("hood", "part")
        .agg(_shuffle_cost(block_shingles).alias("cost"))
        .drop("part")
    )
    budgets = oversized.select("hood", (-_MAX_COST_RATIO * F.col("cost")).alias("cost"))
    net_costs = (
        partition_costs.unionByName(budgets)
        .groupBy("hood")
        .agg(F.sum("cost").alias("cost"))
    )
    split_hoods = materialize(net_costs.filter("cost <= 0").select("hood"))

    assigned = flagged.join(
        assignments.drop("weight").join(split_hoods, "hood"), ["hood", "doc_id"]
    )
    partitions = materialize(
        assigned.withColumn("hood", F.col("part")).select(*members.columns)
    )
    return NeighbourhoodSplit(
        flagged.filter("is_tied").select("doc_id", "label"), partitions, split_hoods
    )


def _with_core_differences(members: DataFrame, min_percent: int) -> DataFrame:
    """Add each member's ``difference`` from its neighbourhood's core, its ``excess`` and the ``core_size``."""
    hood_window = Window.partitionBy("hood")
    ranked = members.withColumn(
        "draw", F.row_number().over(hood_window.orderBy(F.xxhash64("hood", "doc_id")))
    )
    cores = materialize(
        ranked.filter(F.col("draw") <= _CORE_SAMPLE_SIZE)
        .withColumn("voters", F.count("*").over(hood_window))
        .select("hood", "voters", F.explode("shingles").alias("shingle"))
        .groupBy("hood", "voters", "shingle")
        .count()
        .filter("2 * count > voters")
        .groupBy("hood")
        .agg(F.sort_array(F.collect_list("shingle")).alias("core"))
    )
    excess = (100 + min_percent) * F.size("difference").cast("bigint") - (
        100 - min_percent
    ) * F.col("own_size")
    return (
        members.join(cores, "hood", "left")
        .withColumn("core", F.coalesce("core", F.array()))
        .withColumn(
            "difference",
            F.concat(
                F.array_except("shingles", "core"), F.array_except("core", "shingles")
            ),
        )
        .withColumns(
            {
                "own_size": F.size("shingles").cast("bigint"),
                "core_size": F.size("core").cast("bigint"),
            }
        )
        .select(*members.columns, "difference", excess.alias("excess"), "core_size")
    )


def _assign_partitions(members: DataFrame, min_percent: int) -> DataFrame:
    """Assign members to partitions using prefix filtering.

    In a similar pair that is not already linked, the member with the larger excess has no direct link at all. It uses
    a longer *probe* prefix, and the other a shorter *index* prefix. Shingles with the same minimum ``doc_id`` form one
    partition.
    """

    def prefix_length(min_overlap: Column) -> Column:
        return F.greatest(
            F.size("difference") - F.ceil(min_overlap) + 1, F.lit(0)
        ).cast("int")

    excess = F.col("excess")
    min_excess = F.col("least.excess")
    overlap_weight = 2 * (100 + min_percent)
    index_length = prefix_length(
        (excess + F.greatest(excess, 1 - min_excess)) / overlap_weight
    )
    # The core itself would have the lowest excess, and each shared shingle adds at least twice the threshold to it.
    core_bound = (excess - (100 - min_percent) * F.col("core_size")) / (
        overlap_weight - 2 * min_percent
    )
    probe_length = prefix_length(
        F.greatest((excess + min_excess) / overlap_weight, core_bound)
    )
    shingles = F.slice(
        "difference",
        1,
        F.when(F.col("is_tied"), F.col("waiting")).otherwise(probe_length),
    )
    entries = members.withColumn("waiting", index_length).select(
        "hood",
        "doc_id",
        "label",
        "weight",
        "is_tied",
        "waiting",
        F.posexplode(shingles).alias("place", "shingle"),
    )
    # Use a hashed key: if it included hood, Spark could reuse a join's partitioning, with a whole hood in one task.
    entries = entries.withColumn("meeting", F.xxhash64("hood", "shingle"))
    buckets = entries.groupBy("meeting").agg(
        F.expr(
            "any(place < waiting) AND any(NOT is_tied) AND min(label) < max(label) AS is_needed"
        ),
        F.xxhash64(F.min("hood"), F.min("doc_id")).alias("part"),
    )
    candidates = entries.join(
        prepare_for_skew_join(buckets.filter("is_needed")), "meeting"
    )
    return candidates.select("hood", "part", "doc_id", "weight").distinct()
