"""Removing boilerplate: lines that occur on many different sites.

How often a line occurs does not matter, so a site's own footer and the lines of a much-copied page on one site stay.
Each line's sites are counted in a HyperLogLog sketch, which tasks build on their own and the aggregation merges. Only
the lines whose estimate lies too close to the threshold to trust are counted exactly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.columns import ColumnOrName, as_column
from chaindesk.llm.tables import select_with_doc_id, null_as_empty
from chaindesk.sources.scratch import materialize

_PADDING = " \t\r"


@dataclass(frozen=True)
class LineDedupConfig:
    """What counts as boilerplate, and how closely sites are estimated.

    Attributes:
        min_sites: a line is boilerplate if it occurs on this many sites or more.
        sketch_bits: a sketch has at most two to the power of this many registers.
        standard_errors: estimates within this many standard errors of ``min_sites`` are replaced by exact counts.
    """

    min_sites: int = 10
    sketch_bits: int = 10
    standard_errors: float = 6.0

    @property
    def margin(self) -> float:
        return 1 + self.min_sites * self.standard_errors * 1.04 / 2 ** (
            self.sketch_bits / 2
        )


def line_occurrences(docs: DataFrame, site: ColumnOrName = "source") -> DataFrame:
    """Every line that is not blank, as ``doc_id``, ``text_hash``, ``line_no``, ``line_hash`` and ``site``."""
    text = null_as_empty("text")
    texts = select_with_doc_id(
        docs, text.alias("text"), as_column(site).cast("string").alias("site")
    )
    # Hashed in a generator of its own, or the hash would be computed again for every line.
    hashed = texts.select(
        "*", F.explode(F.array(F.xxhash64("text"))).alias("text_hash")
    )
    lines = hashed.select(
        "doc_id",
        "text_hash",
        "site",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    line = F.btrim("line", F.lit(_PADDING))
    return lines.filter(line != "").select(
        "doc_id", "text_hash", "line_no", F.xxhash64(line).alias("line_hash"), "site"
    )


def find_boilerplate_lines(
    sightings: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """The ``line_hash`` of each boilerplate line, with its ``n_sites`` and whether that count ``is_exact``."""
    n_sites = F.col("n_sites")
    threshold = settings.min_sites
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", settings.sketch_bits))
    estimated = sightings.groupBy("line_hash").agg(estimate.alias("n_sites"))
    widespread = materialize(estimated.filter(n_sites >= threshold - settings.margin))

    beyond_doubt = n_sites > threshold + settings.margin
    doubtful = sightings.select("line_hash", "site").join(
        widespread.filter(~beyond_doubt), "line_hash", "left_semi"
    )
    # Rebalanced, so that a line with a great many sightings can be split in the join and is then combined in each task.
    sites = F.count_distinct("site").alias("n_sites")
    counted = (
        doubtful.hint("rebalance")
        .groupBy("line_hash")
        .agg(sites)
        .filter(n_sites >= threshold)
    )
    certain = widespread.filter(beyond_doubt).withColumn("is_exact", F.lit(False))
    return certain.unionByName(counted.withColumn("is_exact", F.lit(True)))


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    settings: LineDedupConfig = LineDedupConfig(),
) -> DataFrame:
    """For every row: ``doc_id``, ``n_lines``, ``removed_lines`` and the ``text`` without its boilerplate.

    Lines end at a line feed and are compared without the spaces, tabs and carriage returns around them. Blank lines
    always stay, and null and empty texts are one such line. A null site adds to no line's count, but its rows lose
    their boilerplate like all others. A repeated row gets its result repeated. Rows without an id are left out.
    """
    sightings = materialize(line_occurrences(docs, site))
    boilerplate = materialize(
        find_boilerplate_lines(sightings, settings).select("line_hash")
    )
    doomed = sightings.join(boilerplate, "line_hash", "left_semi").groupBy(
        "doc_id", "text_hash"
    )

    text = null_as_empty("text")
    texts = select_with_doc_id(
        docs, text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    marked = texts.join(
        doomed.agg(F.collect_set("line_no").alias("gone")),
        ["doc_id", "text_hash"],
        "left",
    ).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("gone", F.array()).alias("gone"),
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return marked.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("gone").cast("bigint").alias("removed_lines"),
        F.array_join(
            F.transform(staying, lambda line_no: F.get("lines", line_no)), "\n"
        ).alias("text"),
    )
