"""Live evaluation of the momentum strategy: after each snapshot in arrival order, including late snapshots.

Unlike in an event-time replay, a late snapshot can become a contract's previous quote and make an already received
quote qualify retroactively, and a signalled quote no longer blocks a conflicting one. Each snapshot is a *step*.
All steps of a batch are evaluated together, using the range of steps over which each comparison is valid.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaindesk.functions import rules
from chaindesk.functions.clock import MICROSECOND, interval
from chaindesk.operators.documents import with_leg_ids, without_leg_ids
from chaindesk.operators.ordered import (
    SLICE,
    max_agg,
    min_agg,
    with_range_slice,
    running,
)
from chaindesk.operators.quotes import LAG_COLUMNS, prune_quote_state
from chaindesk.operators.sizing import (
    transform_by_skew,
    detect_skewed_keys,
    get_shuffle_partitions,
)
from chaindesk.operators.strategies import CONFLICT_KEYS, to_signals
from chaindesk.schemas import (
    CHAIN_KEYS,
    CONTRACT_KEYS,
    LEG_KEYS,
    LIVE_LEGS_SCHEMA,
    QUOTE_ORDER,
)
from chaindesk.settings import Momentum
from chaindesk.sources.scratch import materialize

_HISTORY_STEP = -(2**63)


def compare_arrivals(
    history: DataFrame, arrivals: DataFrame, strategy: Momentum
) -> DataFrame:
    """Scan the quotes once and materialize each comparison that ``qualifies`` for a signal or is its contract's last."""
    qualifies = rules.momentum_entry(strategy) & ~F.col("signalled")
    comparisons = _build_comparisons(_with_steps(history, arrivals)).withColumn(
        "qualifies", qualifies
    )
    return materialize(comparisons.filter("qualifies OR until IS NULL"))


def signals_by_arrival(
    history: DataFrame,
    arrivals: DataFrame,
    strategy: Momentum = Momentum(),
    comparisons: DataFrame | None = None,
) -> DataFrame:
    """Return the signals triggered by the complete quotes of new snapshots. ``emitted_by`` is the triggering snapshot.

    ``history`` is the output of ``live_legs`` for the preceding snapshots. Pass ``comparisons`` to reuse an existing
    result of ``compare_arrivals``.
    """
    if strategy.on_conflict != "drop":
        raise ValueError("signals in arrival order support only on_conflict='drop'")
    if comparisons is None:
        comparisons = compare_arrivals(history, arrivals, strategy)
    candidates = comparisons.filter("qualifies").drop("qualifies", "previous")
    emitted = _select_first_unblocked_step(
        _expire_at_lookback(candidates, _with_steps(history, arrivals), strategy)
    )
    with_null_emitted_at = emitted.withColumn(
        "emitted_at", F.lit(None).cast("timestamp_ntz")
    )
    return without_leg_ids(to_signals(with_null_emitted_at, strategy, "emitted_by"))


def live_legs(
    comparisons: DataFrame, signals: DataFrame, strategy: Momentum
) -> DataFrame:
    """Return the state for later snapshots: each contract's last two recent quotes and whether they were signalled.

    The two quotes come from the contract's last comparison in the output of ``compare_arrivals``.
    """
    last_two = (
        comparisons.filter("until IS NULL")
        .withColumn("latest", F.struct(*comparisons.select("previous.*").columns))
        .select(
            *CONTRACT_KEYS, F.inline(F.array_compact(F.array("latest", "previous")))
        )
    )
    pruned = prune_quote_state(last_two, strategy.lookback)
    flagged = pruned.join(
        signals.select(*LEG_KEYS, "emitted_by"), list(LEG_KEYS), "left"
    )
    return flagged.withColumn(
        "signalled", F.expr("signalled OR emitted_by IS NOT NULL")
    ).selectExpr(*LIVE_LEGS_SCHEMA)


def _with_steps(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    state = history.withColumn("step", F.lit(_HISTORY_STEP))
    return with_leg_ids(
        _as_unsignalled_legs(arrivals)
        .withColumn("step", F.col("snapshot_id"))
        .unionByName(state)
    )


def _as_unsignalled_legs(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("signalled", F.lit(False)).selectExpr(*LIVE_LEGS_SCHEMA)


def _build_comparisons(quotes: DataFrame) -> DataFrame:
    """Return each contract's latest quote and ``prev_*`` values, valid from ``step`` to ``until`` (exclusive).

    On each arrival, the older of the incoming quote and the latest so far is superseded. The newest superseded quote
    is ``previous``.
    """
    value_columns = [
        name
        for name in quotes.columns
        if name not in (*CONTRACT_KEYS, *QUOTE_ORDER, "step")
    ]
    arrival_order = ["step", "quote_id"]
    rows = quotes.select(
        *CONTRACT_KEYS,
        *arrival_order,
        F.struct(*QUOTE_ORDER, *value_columns).alias("quote"),
    )
    superseded = F.when(F.col("before").isNotNull(), F.least("quote", "before"))

    def scan_unskewed(df: DataFrame) -> DataFrame:
        arrival_window = Window.partitionBy(*CONTRACT_KEYS).orderBy(*arrival_order)
        prior_latest = F.max("quote").over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        df = df.withColumns(
            {"before": prior_latest, "until": F.lead("step").over(arrival_window)}
        )
        return df.withColumn("previous", F.max(superseded).over(arrival_window))

    def scan_skewed(df: DataFrame) -> DataFrame:
        scan = partial(running, keys=CONTRACT_KEYS, order=arrival_order, slices=SLICE)
        df = with_range_slice(
            df, [*CONTRACT_KEYS, *arrival_order], get_shuffle_partitions(df)
        )
        df = scan(df, folds={"until": min_agg("step")}, exclusive=True, backward=True)
        df = materialize(scan(df, folds={"before": max_agg("quote")}, exclusive=True))
        return scan(df, folds={"previous": max_agg(superseded)}).drop(SLICE)

    prev_values = (f"previous.{name} AS prev_{name}" for name in LAG_COLUMNS)
    return (
        transform_by_skew(
            rows, detect_skewed_keys(rows, CONTRACT_KEYS), scan_unskewed, scan_skewed
        )
        .filter("until IS DISTINCT FROM step")
        .withColumn("latest", F.greatest("quote", "before"))
        .selectExpr(
            *CONTRACT_KEYS, "step", "until", "latest.*", "previous", *prev_values
        )
    )


def _expire_at_lookback(
    candidates: DataFrame, quotes: DataFrame, strategy: Momentum
) -> DataFrame:
    """Cap each comparison's ``until`` at the first step at which its previous quote falls outside the lookback."""
    steps = quotes.groupBy(*CHAIN_KEYS, F.col("created_at").alias("at")).agg(
        F.min("step").alias("tick_step")
    )
    lookups = candidates.withColumn(
        "at", F.col("prev_created_at") + interval(strategy.lookback + MICROSECOND)
    )
    combined = lookups.unionByName(steps, allowMissingColumns=True)
    # A lookup row has a null tick_step, so the backward scan reaches it after same-time steps and includes them.
    return (
        running(
            combined,
            CHAIN_KEYS,
            ["at", "tick_step"],
            {"pushed_out_by": min_agg("tick_step")},
            backward=True,
        )
        .withColumn("until", F.least("until", "pushed_out_by"))
        .filter("tick_step IS NULL AND (until IS NULL OR step < until)")
        .selectExpr(*candidates.columns)
    )


def _select_first_unblocked_step(candidates: DataFrame) -> DataFrame:
    """Keep the first comparison that emits a signal for each quote, with the emitting step as ``emitted_by``.

    Conflicting quotes block each other only while neither has been signalled. A step at which only one side qualifies
    signals that side and unblocks both, until a single snapshot brings a new qualifying quote for each side.
    """
    events = candidates.selectExpr(
        "*", "stack(2, step, 1, until, -1) AS (event, change)"
    ).filter("event IS NOT NULL")
    pair_window = Window.partitionBy(*CONFLICT_KEYS)
    event = F.col("event")
    running_window = pair_window.orderBy("event")
    new_quote_count = F.count_if(F.expr("change = 1 AND snapshot_id = step")).over(
        running_window.rangeBetween(0, 0)
    )
    is_unblocked = F.when(F.sum("change").over(running_window) == 1, True).when(
        new_quote_count == 2, False
    )
    first_emit_step = F.min("emitted_by").over(
        Window.partitionBy(*CONFLICT_KEYS, "quote_id")
    )
    return (
        events.withColumn("verdict", is_unblocked)
        .withColumn("free", F.last("verdict", ignorenulls=True).over(running_window))
        .withColumn(
            "emitted_by",
            F.min(F.when(F.col("free"), event)).over(pair_window.orderBy(event.desc())),
        )
        .filter(
            "change = 1 AND emitted_by IS NOT NULL AND (until IS NULL OR emitted_by < until)"
        )
        .withColumn("first_attempt", first_emit_step)
        .filter("emitted_by = first_attempt")
    )
