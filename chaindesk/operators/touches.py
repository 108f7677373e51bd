"""Find the first quote of the day at which a contract's price touches a bound, and the quotes leading up to it.

Joining every signal to the rest of its day would pair each with hundreds of quotes. Instead, the day is aggregated to
the minimum and maximum price of each five-minute block. These summaries identify the block containing a signal's exit,
so the signal is joined only to quotes in that block and in its starting block. For dense blocks, the same pruning is
repeated on progressively finer sub-blocks, so the work per signal stays bounded regardless of quote density.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions.clock import DAY, MICROSECOND, period_index
from chaindesk.operators.sizing import (
    MAX_PAIRED_ROWS,
    transform_by_skew,
    detect_skewed_keys,
    is_skewed,
    repartition_by_row_count,
    get_row_limit,
    prepare_for_skew_join,
    estimate_task_count,
)
from chaindesk.schemas import CONTRACT_KEYS, QUOTE_ORDER
from chaindesk.sources.scratch import materialize

# A day has 288 top-level blocks, and each subsequent length splits the previous one into at most 250 sub-blocks.
_BLOCK_LENGTHS = (
    timedelta(minutes=5),
    timedelta(seconds=5),
    timedelta(milliseconds=20),
    timedelta(microseconds=100),
    MICROSECOND,
)
_BLOCK_KEYS = (*CONTRACT_KEYS, "block")
_TOUCH_COLUMNS = (*QUOTE_ORDER, "price")


@dataclass(frozen=True)
class PriceBounds:
    """Optional lower and upper price bounds. A touch is a price at or below the floor, or at or above the ceiling."""

    floor: Column | None = None
    ceiling: Column | None = None

    def limits(self, name: str) -> dict[str, Column]:
        sides = {"floor": self.floor, "ceiling": self.ceiling}
        return {
            f"{name}_{side}": limit
            for side, limit in sides.items()
            if limit is not None
        }

    def touched_sql(self, name: str, low: str, high: str) -> str:
        """Build a SQL predicate that checks whether a price range touches the bound columns from ``limits``."""
        predicates = {
            f"{low} <= {name}_floor": self.floor,
            f"{high} >= {name}_ceiling": self.ceiling,
        }
        return (
            "("
            + " OR ".join(
                predicate
                for predicate, limit in predicates.items()
                if limit is not None
            )
            + ")"
        )


@dataclass(frozen=True)
class SearchTier:
    """A group of contract-days searched with the same block lengths: all days, those in ``busy_days``, or the rest.

    ``crowded`` is a skew predicate matching the quotes of contract-days with too many quotes or entries for one task.
    """

    lengths: Sequence[timedelta]
    busy_days: DataFrame | None = None
    crowded: Column | None = None

    def share_of(self, df: DataFrame, at: str = "created_at") -> DataFrame:
        if self.busy_days is None:
            return df
        how = "left_semi" if len(self.lengths) > 1 else "left_anti"
        return (
            df.withColumn("day", period_index(at, DAY))
            .join(self.busy_days, [*CONTRACT_KEYS, "day"], how)
            .drop("day")
        )


def search_tiers(entries: DataFrame, quotes: DataFrame) -> list[SearchTier]:
    """Choose the search depth. Only days with many entries need finer blocks, and only while blocks remain dense."""

    def has_skewed_blocks(df: DataFrame, length: timedelta) -> bool:
        return is_skewed(
            df, [*CONTRACT_KEYS, period_index("created_at", length)], MAX_PAIRED_ROWS
        )

    depth = 1
    key_rows = quotes.select(*CONTRACT_KEYS, "created_at")
    if has_skewed_blocks(entries, DAY):
        key_rows = key_rows.unionByName(entries.select(*key_rows.columns))
        while depth < len(_BLOCK_LENGTHS) and has_skewed_blocks(
            quotes, _BLOCK_LENGTHS[depth - 1]
        ):
            depth += 1
    skew_predicate = detect_skewed_keys(
        key_rows, [*CONTRACT_KEYS, period_index("created_at", DAY)]
    )
    if depth == 1:
        return [SearchTier(_BLOCK_LENGTHS[:1], crowded=skew_predicate)]
    daily_counts = entries.groupBy(
        *CONTRACT_KEYS, period_index("created_at", DAY).alias("day")
    ).count()
    busy_days = materialize(
        daily_counts.filter(F.col("count") > get_row_limit(entries, MAX_PAIRED_ROWS))
    )
    return [
        SearchTier(_BLOCK_LENGTHS[:1], busy_days, skew_predicate),
        SearchTier(_BLOCK_LENGTHS[:depth], busy_days, skew_predicate),
    ]


def find_first_touches(
    entries: DataFrame,
    quotes: DataFrame,
    bounds_by_name: Mapping[str, PriceBounds],
    start: Column,
    price: str = "last_price",
    tiers: Sequence[SearchTier] = (),
    basis: Sequence[str] = (),
) -> DataFrame:
    """Add a column per key of ``bounds_by_name`` with each entry's first same-day quote that touches those bounds.

    Entries need contract keys, a unique ``signal_id`` and a ``created_at`` that determines the day. Quotes are searched
    from ``start`` on, ordered by time and id. A touch is a struct of ``created_at``, ``quote_id`` and ``price``, or
    null. Callers that also use ``join_forward_quotes`` should pass the same ``search_tiers`` result to both. Quotes
    with a null price, which never touch a bound, are then retained so that both can reuse one shuffle of the quotes.

    ``basis`` optionally lists the entry columns from which all bounds are derived. These are then shuffled instead of
    the floors and ceilings, which is cheaper when many bounds are based on one price.
    """
    searchable_quotes = quotes if tiers else quotes.filter(F.isnotnull(price))
    prices = searchable_quotes.selectExpr(
        *CONTRACT_KEYS, *QUOTE_ORDER, f"{price} AS price"
    )
    bound_columns = basis or [
        limit.alias(column) for column, limit in _limits(bounds_by_name).items()
    ]
    searches = entries.select(
        "signal_id", *CONTRACT_KEYS, "created_at", start.alias("start"), *bound_columns
    )
    tier_results = (
        _search_first_touches(
            tier.share_of(searches), tier.share_of(prices), bounds_by_name, tier
        )
        for tier in tiers or search_tiers(entries, prices)
    )
    return entries.join(
        reduce(DataFrame.unionByName, tier_results), "signal_id", "left"
    )


def join_forward_quotes(
    intervals: DataFrame,
    quotes: DataFrame,
    start: str,
    end: str,
    tiers: Sequence[SearchTier],
) -> DataFrame:
    """Join each row to its contract's quotes between ``start`` and ``end``, which must fall on the same day."""

    def join_tier(tier: SearchTier) -> DataFrame:
        coarsest_length = tier.lengths[0]
        tier_quotes = tier.share_of(quotes)
        block_ids = F.sequence(
            period_index(start, coarsest_length), period_index(end, coarsest_length)
        )
        candidate_blocks = tier.share_of(intervals, start).withColumn(
            "block", F.explode(block_ids)
        )
        for length, sub_length in pairwise(tier.lengths):
            candidate_blocks = (
                candidate_blocks.join(
                    prepare_for_skew_join(
                        _summarize_sub_blocks(
                            tier_quotes, length, sub_length, F.count("*")
                        )
                    ),
                    [*CONTRACT_KEYS, "block"],
                )
                .withColumns(
                    {
                        "first_part": period_index(start, sub_length),
                        "last_part": period_index(end, sub_length),
                    }
                )
                .withColumn(
                    "block",
                    F.expr(
                        "explode(filter(parts.part, p -> p BETWEEN first_part AND last_part))"
                    ),
                )
                .select(*intervals.columns, "block")
            )
        return _join_block_quotes(candidate_blocks, tier_quotes, tier).filter(
            f"created_at BETWEEN {start} AND {end}"
        )

    return reduce(DataFrame.unionByName, map(join_tier, tiers))


def _limits(bounds_by_name: Mapping[str, PriceBounds]) -> dict[str, Column]:
    return {
        column: limit
        for name, bounds in bounds_by_name.items()
        for column, limit in bounds.limits(name).items()
    }


def _with_bounds(df: DataFrame, bounds_by_name: Mapping[str, PriceBounds]) -> DataFrame:
    """Derive any missing floor and ceiling columns from the basis columns."""
    return df.withColumns(
        {
            name: limit
            for name, limit in _limits(bounds_by_name).items()
            if name not in df.columns
        }
    )


def _search_first_touches(
    searches: DataFrame,
    prices: DataFrame,
    bounds_by_name: Mapping[str, PriceBounds],
    tier: SearchTier,
) -> DataFrame:
    candidate_blocks = _find_candidate_blocks(searches, prices, bounds_by_name, tier)
    if tier.lengths[-1] == MICROSECOND:
        prices = prices.groupBy(*CONTRACT_KEYS, "created_at", "price").agg(
            F.min("quote_id").alias("quote_id")
        )

    block_prices = prices.withColumn(
        "block", period_index("created_at", tier.lengths[-1])
    )
    candidate_touches = _find_candidate_touches(
        candidate_blocks, block_prices, bounds_by_name, tier.crowded
    )
    return candidate_touches.groupBy("signal_id").agg(
        *(F.min(name).alias(name) for name in bounds_by_name)
    )


def _find_candidate_blocks(
    searches: DataFrame,
    prices: DataFrame,
    bounds_by_name: Mapping[str, PriceBounds],
    tier: SearchTier,
) -> DataFrame:
    """Return one row per search and block, at the tier's finest length, that may contain one of its first touches.

    A search can fan out to its starting block plus one block per set of bounds, and a task buffers all of these rows
    for the shuffle, so the task count is based on the fan-out. Only skewed days use the join that Spark can split,
    because it reshuffles the summaries.
    """

    def drill_down(subset: DataFrame, num_partitions: int | None = None) -> DataFrame:
        use_skew_join = tier.crowded is not None and not num_partitions
        candidate_blocks = subset.withColumn(
            "block", period_index("created_at", DAY)
        ).drop("created_at")
        for length, sub_length in pairwise([DAY, *tier.lengths]):
            price_ranges = _summarize_sub_blocks(
                prices,
                length,
                sub_length,
                F.min("price").alias("low"),
                F.max("price").alias("high"),
            )
            price_ranges = (
                prepare_for_skew_join(price_ranges) if use_skew_join else price_ranges
            )
            candidate_blocks = _refine_candidate_blocks(
                (
                    candidate_blocks.repartition(num_partitions, *_BLOCK_KEYS)
                    if num_partitions
                    else candidate_blocks
                ),
                price_ranges,
                bounds_by_name,
                sub_length,
            )
        return candidate_blocks

    if task_count := estimate_task_count(searches, fan_out=len(bounds_by_name) + 1):
        return transform_by_skew(
            searches,
            tier.crowded,
            lambda non_skewed: drill_down(non_skewed, task_count),
            drill_down,
        )
    return drill_down(searches)


def _find_candidate_touches(
    candidate_blocks: DataFrame,
    prices: DataFrame,
    bounds_by_name: Mapping[str, PriceBounds],
    crowded: Column | None,
) -> DataFrame:
    """Return a superset of each search's first touches from its candidate blocks.

    Spark computes the minimum of a struct by sorting all rows, here every pair of candidate block and quote. To avoid
    that sort, quotes are numbered within each block, and each candidate keeps only its lowest-numbered touches as the
    joined rows are aggregated. Skewed days are not numbered, so that Spark can split their blocks across many tasks.
    """
    touch_predicates = {
        name: bounds.touched_sql(name, "price", "price")
        for name, bounds in bounds_by_name.items()
    }

    def join_touching_quotes(quotes: DataFrame) -> DataFrame:
        joined = _with_bounds(
            candidate_blocks.join(quotes, list(_BLOCK_KEYS)), bounds_by_name
        )
        return joined.filter(
            f"created_at >= start AND ({' OR '.join(touch_predicates.values())})"
        )

    def build_first_touch_agg(predicate: str) -> Column:
        fields = ", ".join(
            f"min_by({field}, if({predicate}, place, NULL)) AS {field}"
            for field in _TOUCH_COLUMNS
        )
        return F.expr(f"if(any({predicate}), struct({fields}), NULL)")

    def get_first_touches_per_block(non_skewed: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*_BLOCK_KEYS).orderBy(*_TOUCH_COLUMNS)
        )
        return (
            join_touching_quotes(
                repartition_by_row_count(
                    non_skewed, _BLOCK_KEYS, sized_by=candidate_blocks
                ).withColumn("place", row_number)
            )
            .groupBy(*_BLOCK_KEYS, "signal_id")
            .agg(
                *(
                    build_first_touch_agg(predicate).alias(name)
                    for name, predicate in touch_predicates.items()
                )
            )
            .drop(*_BLOCK_KEYS)
        )

    def get_all_touches(skewed: DataFrame) -> DataFrame:
        touches = (
            F.when(F.expr(predicate), F.struct(*_TOUCH_COLUMNS)).alias(name)
            for name, predicate in touch_predicates.items()
        )
        return join_touching_quotes(skewed).select("signal_id", *touches)

    return transform_by_skew(
        prices, crowded, get_first_touches_per_block, get_all_touches
    )


def _join_block_quotes(
    candidate_blocks: DataFrame, quotes: DataFrame, tier: SearchTier
) -> DataFrame:
    """Join candidate blocks to their quotes, partitioned as in ``_find_candidate_touches`` unless a day is skewed.

    Spark reuses a shuffle only for identical plans, so the price column is temporarily renamed to match that plan.
    """
    block = period_index("created_at", tier.lengths[-1])
    block_quotes = quotes.withColumnRenamed("last_price", "_price").withColumn(
        "block", block
    )
    if tier.crowded is None:
        block_quotes = repartition_by_row_count(
            block_quotes, _BLOCK_KEYS, sized_by=candidate_blocks
        )
    return candidate_blocks.join(
        block_quotes.withColumnRenamed("_price", "last_price"), list(_BLOCK_KEYS)
    ).drop("block")


def _summarize_sub_blocks(
    quotes: DataFrame, length: timedelta, sub_length: timedelta, *aggregates: Column
) -> DataFrame:
    """Collect the index and aggregates of each non-empty sub-block, in time order, per contract and block."""
    sub_blocks = quotes.groupBy(
        *CONTRACT_KEYS, period_index("created_at", sub_length).alias("part")
    ).agg(*aggregates)
    sorted_sub_blocks = F.sort_array(
        F.collect_list(
            F.struct(
                *(name for name in sub_blocks.columns if name not in CONTRACT_KEYS)
            )
        )
    )
    return sub_blocks.groupBy(
        *CONTRACT_KEYS, F.expr(f"part div {length // sub_length} AS block")
    ).agg(sorted_sub_blocks.alias("parts"))


def _refine_candidate_blocks(
    candidate_blocks: DataFrame,
    price_ranges: DataFrame,
    bounds_by_name: Mapping[str, PriceBounds],
    sub_length: timedelta,
) -> DataFrame:
    """Replace each candidate block with those of its sub-blocks that may contain a first touch.

    The starting block's low and high may come from quotes before ``start``, so the next touching block is kept too.
    """
    touch_predicates = [
        bounds.touched_sql(name, "p.low", "p.high")
        for name, bounds in bounds_by_name.items()
    ]
    start_block_predicate = f"p.part = start_part AND ({' OR '.join(touch_predicates)})"
    later_block_predicates = [
        f"p.part > start_part AND {predicate}" for predicate in touch_predicates
    ]
    first_matches_sql = ", ".join(
        f"get(filter(parts, p -> {predicate}), 0).part"
        for predicate in [start_block_predicate, *later_block_predicates]
    )
    joined = candidate_blocks.withColumn(
        "start_part", period_index("start", sub_length)
    ).join(price_ranges, [*CONTRACT_KEYS, "block"])
    return (
        _with_bounds(joined, bounds_by_name)
        .withColumn(
            "block", F.expr(f"explode(array_distinct(array({first_matches_sql})))")
        )
        .select(*candidate_blocks.columns)
    )
