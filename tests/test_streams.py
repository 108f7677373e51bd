"""Streaming tests for micro-batch boundary edge cases and crash recovery. All malformed payloads are synthetic."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chaindesk.operators import repair
from chaindesk.plans.inputs import broker_records, order_records
from chaindesk.plans.streams.jobs import stream_snapshot_signals
from chaindesk.schemas import INPUT_SCHEMAS, LEG_KEYS, LIVE_LEGS_SCHEMA
from chaindesk.settings import Breakout, Momentum
from chaindesk.sources.folders import Folder
from chaindesk.sources.tables import Period
from chaindesk.sources.warehouse import Warehouse
from chaindesk.streaming.orders import (
    TradingPipelineStream,
    OrderDecisionStream,
    RequestTimeoutStream,
)
from chaindesk.streaming.playback import replay_stream
from chaindesk.streaming.quotes import (
    QuoteBoardStream,
    QuoteIngestStream,
    SilenceAlertStream,
    SpotBarStream,
)
from chaindesk.streaming.runner import Inbox
from chaindesk.streaming.signals import (
    ExitAlertStream,
    SnapshotSignalStream,
    StrategySignalStream,
)
from tests.support.rows import (
    make_arrow_table,
    at,
    make_payload,
    make_fetch,
    frame,
    make_leg,
    quote,
    signal,
    make_snapshot,
    collect_tuples,
    write_tables,
)
from tests.support.stops import Stopped, stop_before_writing

RISING_MEASURES = {"last_price": 51, "oi": 1010, "volume": 1030}
LISTED_INSTRUMENTS = [{"security_id": "77", "display_name": "ABC 06 MAR 4150 CALL"}]
FLAT_CHAIN, RISEN_CHAIN = (
    make_payload({"4150": {"ce": make_leg(**changes)}})
    for changes in ({}, RISING_MEASURES)
)
DAY = 86_400


@pytest.fixture
def places(spark, tmp_path):
    return Inbox(Folder(spark, str(tmp_path / "inbox"))), Warehouse(
        spark, str(tmp_path / "out")
    )


@pytest.fixture
def deliver():
    """Return a function that writes rows to a stream's inbox as one file. IDs keep incrementing across calls."""
    ids = count(1)

    def write_input_file(stream, rows, table=None):
        schema = INPUT_SCHEMAS[table or stream.reads]
        rows_with_ids = [{next(iter(schema)): next(ids)} | row for row in rows]
        folder = Path(stream.inbox.folder.path, table or stream.reads)
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(schema, rows_with_ids),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return stream

    return write_input_file


def drain_with_crash_and_restart(stream):
    """Simulate a crash after the batch writes its output but before Spark commits it, then restart the stream."""
    original_process = stream.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(stream, "process", process_and_crash)
        stream.drain()
    stream.drain()


def corrupt_date_partition(table, trade_date="2025-03-04"):
    """Write a deliberately corrupt file to a date partition so that any scan of that partition fails."""
    folder = Path(table.folder.path, f"trade_date={trade_date}")
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "broken").write_text("neither Parquet nor JSON")


def read_days(table, *days):
    return table.read(
        Period(*((at(day * DAY), at(day * DAY)) for day in days))
        .from_start_of_day()
        .to_end_of_day()
    )


def test_ingest_writes_quotes_and_rejected_snapshots_exactly_once(places, deliver):
    stream = QuoteIngestStream(*places)
    payload = make_payload({"4150": {"ce": make_leg()}})
    drain_with_crash_and_restart(
        deliver(
            stream,
            [
                make_fetch(0, payload),
                make_fetch(30, "<html>"),
                make_fetch(-3600, payload),
            ],
        )
    )
    deliver(stream, [make_fetch(-60, payload)]).drain()
    assert collect_tuples(stream.warehouse.leg_quotes.read(), "snapshot_id") == [
        (1,),
        (4,),
    ]
    assert collect_tuples(
        stream.warehouse.rejected_snapshots.read(), "snapshot_id", "payload"
    ) == [(2, "<html>")]


def test_json_lines_inbox_preserves_microseconds(spark, places):
    inbox, warehouse = places
    fetches = frame(
        spark,
        "chain_fetches",
        [make_fetch(0.123456, make_payload({"4150": {"ce": make_leg()}}))],
    )
    replay_stream(
        QuoteIngestStream(Inbox(inbox.folder, "json"), warehouse),
        fetches,
        "fetch_id",
        count=1,
    )
    assert collect_tuples(warehouse.leg_quotes.read(), "created_at") == [
        (at(0.123456),)
    ]


def test_running_stream_processes_new_files_on_trigger_interval(places, deliver):
    stream = QuoteBoardStream(*places)
    query = stream.start(every=timedelta(seconds=0.2))
    try:
        for seconds in (0, 30):
            deliver(stream, [quote(seconds)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        stream.warehouse.quote_board.read(), "quote_id", "prev_quote_id"
    ) == [(2, 1)]


def test_late_quote_can_replace_previous_quote_on_quote_board(places, deliver):
    stream = QuoteBoardStream(*places)
    deliver(stream, [quote(0), quote(60), quote(0, strike=4200)]).drain()
    drain_with_crash_and_restart(deliver(stream, [quote(30), quote(-30)]))
    assert collect_tuples(
        stream.warehouse.quote_board.read(), "quote_id", "prev_quote_id"
    ) == [(2, 4), (3, None)]


def test_very_late_quote_updates_spot_bar_exactly_once(places, deliver):
    stream = SpotBarStream(*places)
    deliver(stream, [quote(30, spot=100), quote(500_000, spot=200)]).drain()
    drain_with_crash_and_restart(deliver(stream, [quote(10, spot=90)]))
    bars = stream.warehouse.spot_bars.read().selectExpr(
        "opening.spot AS open", "closing.spot AS close", "quotes"
    )
    assert collect_tuples(bars, "open", "close", "quotes") == [
        (90, 100, 2),
        (200, 200, 1),
    ]


def test_blocked_quote_emits_signal_in_later_batch(places, deliver):
    stream = StrategySignalStream(*places, Momentum())
    deliver(stream, [quote(0), quote(0, side="pe")]).drain()
    deliver(
        stream, [quote(30, **RISING_MEASURES), quote(30, **RISING_MEASURES, side="pe")]
    ).drain()
    assert stream.signals.read().isEmpty()
    drain_with_crash_and_restart(deliver(stream, [quote(600, side="pe")]))
    assert collect_tuples(stream.signals.read(), "quote_id", "emitted_at") == [
        (3, at(600))
    ]


def test_resistance_levels_persist_across_batches_until_expired(places, deliver):
    stream = StrategySignalStream(*places, Breakout())
    deliver(stream, [quote(0, strike=4200, oi=9000), quote(500)]).drain()
    deliver(stream, [quote(530, **RISING_MEASURES), quote(600, side="pe")]).drain()
    for seconds in (601, 602):
        deliver(stream, [quote(seconds, side="pe")]).drain()
    assert collect_tuples(stream.signals.read(), "quote_id", "emitted_at") == [
        (3, at(601))
    ]


@pytest.mark.parametrize(
    "strategy", [Momentum(), Breakout()], ids=lambda strategy: strategy.name
)
def test_chains_ahead_in_event_time_do_not_suppress_other_chains_signals(
    places, deliver, strategy
):
    stream = StrategySignalStream(*places, strategy)
    deliver(
        stream,
        [quote(0), quote(31, underlying="XYZ"), quote(9000 * DAY, underlying="FAR")],
    ).drain()
    deliver(
        stream,
        [quote(30, **RISING_MEASURES), quote(61, **RISING_MEASURES, underlying="XYZ")],
    ).drain()
    assert collect_tuples(stream.signals.read(), "underlying", "emitted_at") == [
        ("ABC", at(30)),
        ("XYZ", at(61)),
    ]


def test_late_snapshot_triggers_signal_for_stored_quote_despite_crash(places, deliver):
    stream = SnapshotSignalStream(*places)
    deliver(
        stream,
        [
            make_snapshot(
                30,
                make_payload(
                    {
                        "4150": {
                            "ce": make_leg(**RISING_MEASURES),
                            "pe": make_leg(**RISING_MEASURES),
                        }
                    }
                ),
            )
        ],
    ).drain()
    late_snapshot = make_snapshot(
        0, make_payload({"4150": {"ce": make_leg(), "pe": make_leg()}})
    )
    deliver(
        stream,
        [late_snapshot, make_snapshot(60, make_payload({"4150": {"pe": make_leg()}}))],
    )
    with stop_before_writing("state"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stream.drain()
    stream.drain()
    assert collect_tuples(
        stream.warehouse.leg_signals.read(), "snapshot_id", "side", "emitted_by"
    ) == [(1, "ce", 3)]


def test_duplicate_snapshot_keeps_first_version_and_incomplete_snapshots_emit_no_signals(
    spark, places
):
    # Synthetic snapshots: one ID is redelivered with different prices, and some have a null ID, underlying, timestamp or payload.
    flat_payload, rising_payload = (
        make_payload({"4150": {"ce": make_leg(**changes)}})
        for changes in ({}, RISING_MEASURES)
    )
    first_batch = [
        make_snapshot(0, flat_payload),
        make_snapshot(30, flat_payload),
        make_snapshot(0, flat_payload, underlying="XYZ"),
        make_snapshot(10, rising_payload, underlying="XYZ", snapshot_id=None),
        make_snapshot(10, rising_payload, underlying="XYZ", fetched_at=None),
        make_snapshot(10, rising_payload, underlying=None),
        make_snapshot(10, None),
    ]
    last_batch = [
        make_snapshot(30, rising_payload, snapshot_id=2),
        make_snapshot(40, rising_payload, underlying="XYZ", snapshot_id=8),
    ]
    stream = SnapshotSignalStream(*places)
    for batch_id, rows in enumerate([first_batch, [], last_batch]):
        stream.process(frame(spark, "chain_snapshots", rows), batch_id)
    assert collect_tuples(
        stream.warehouse.leg_signals.read(), "snapshot_id", "prev_last_price"
    ) == [(8, 50)]
    state_rows = collect_tuples(
        stream.state(LIVE_LEGS_SCHEMA, LEG_KEYS).read(),
        "snapshot_id",
        "last_price",
        "signalled",
    )
    assert state_rows == [(2, 50, False), (2, 50, False), (3, 50, False), (8, 51, True)]


@pytest.mark.parametrize("signals_first", [True, False])
def test_exit_alerts_are_independent_of_stream_arrival_order(
    places, deliver, signals_first
):
    stream = ExitAlertStream(*places)
    signal_batches = [
        ([signal(10, signal_id=1), signal(10, 53, signal_id=2)], "stored_signals")
    ]
    quote_batches = [
        ([quote(0, 10), quote(30, 51)], None),
        ([quote(900, 55), quote(86_400, 99)], None),
    ]
    *earlier_batches, last_batch = (
        signal_batches + quote_batches
        if signals_first
        else quote_batches + signal_batches
    )
    for rows, table in earlier_batches:
        deliver(stream, rows, table).drain()
    drain_with_crash_and_restart(deliver(stream, *last_batch))
    assert collect_tuples(
        stream.warehouse.exit_alerts.read(), "signal_id", "result", "exit_at"
    ) == [(1, "TARGET", at(900))]


def test_each_poll_batch_reloads_lookup_tables(spark, places, deliver, tmp_path):
    data_dir = write_tables(tmp_path / "data", stored_signals=[signal(0)])
    stream = OrderDecisionStream(*places, lambda: order_records(spark, data_dir))
    poll = {"account_id": 1, "underlying": "ABC", "polled_at": at(10)}
    deliver(stream, [poll]).drain()
    write_tables(
        tmp_path / "data", stored_signals=[signal(0)], instruments=LISTED_INSTRUMENTS
    )
    drain_with_crash_and_restart(deliver(stream, [poll, {}]))
    decisions = collect_tuples(stream.warehouse.decisions.read(), "poll_id", "decision")
    assert decisions == [(1, "NO_SIGNAL"), (2, "ORDER"), (3, "INCOMPLETE")]


def test_request_times_out_only_after_deadline(places, deliver):
    def make_entry(seconds, signal_id, route_key):
        return {
            "account_id": 1,
            "signal_id": signal_id,
            "route_key": route_key,
            "recorded_at": at(seconds),
        }

    stream = RequestTimeoutStream(*places)
    alerts = stream.warehouse.request_alerts
    corrupt_date_partition(alerts)
    deliver(
        stream, [make_entry(0, 1, 1), make_entry(0, 2, 1), make_entry(120, 3, 2)]
    ).drain()
    assert read_days(alerts, 0).isEmpty()
    drain_with_crash_and_restart(
        deliver(
            stream,
            [
                make_entry(120, 1, 2),
                make_entry(120, 3, 1),
                make_entry(121, 2, 2),
                make_entry(121, 4, 1),
            ],
        )
    )
    assert collect_tuples(read_days(alerts, 0), "signal_id") == [(2,)]
    stream.finish()
    assert collect_tuples(read_days(alerts, 0), "signal_id") == [(2,), (4,)]


def test_feed_gap_is_reported_after_other_chains_advance_event_time(places, deliver):
    stream = SilenceAlertStream(*places)
    alerts = stream.warehouse.silence_alerts
    corrupt_date_partition(alerts)
    deliver(stream, [quote(0), quote(0, underlying="XYZ")]).drain()
    deliver(
        stream, [quote(60), quote(50, underlying="XYZ"), quote(100, underlying="XYZ")]
    ).drain()
    assert read_days(alerts, 0).isEmpty()
    drain_with_crash_and_restart(
        deliver(stream, [quote(150, underlying="XYZ"), quote(200, underlying="XYZ")])
    )
    alert_rows = collect_tuples(
        read_days(alerts, 0), "underlying", "quoted_from", "silent_since", "quotes"
    )
    assert alert_rows == [("ABC", at(0), at(60), 2)]


def test_trading_pipeline_places_orders_for_signal_spanning_batches(
    spark, places, deliver, tmp_path
):
    data_dir = write_tables(tmp_path / "data", instruments=LISTED_INSTRUMENTS)
    stream = TradingPipelineStream(*places, lambda: broker_records(spark, data_dir))
    deliver(stream, [make_fetch(0, make_payload({"4150": {"ce": make_leg()}}))]).drain()
    drain_with_crash_and_restart(
        deliver(
            stream,
            [
                make_fetch(
                    600, make_payload({"4150": {"ce": make_leg(**RISING_MEASURES)}})
                )
            ],
        )
    )
    deliver(stream, [make_fetch(660, "<html>"), make_fetch(661, "<html>")]).drain()
    assert collect_tuples(
        stream.warehouse.fetch_decisions.read(), "poll_id", "decision", "signal_id"
    ) == [
        (1, "NO_SIGNAL", None),
        (2, "ORDER", "2-0-ce"),
        (3, "ORDER", "2-0-ce"),
        (4, "NO_SIGNAL", None),
    ]
    assert collect_tuples(stream.warehouse.outbox.read(), "poll_id") == [(2,), (3,)]
    assert [
        line
        for _, line in collect_tuples(
            stream.warehouse.decision_log.read(), "line_no", "line"
        )
    ] == [
        "03-03-2025 10:00:00 | DAY STARTED.",
        "03-03-2025 10:00:00 | No signal.",
        "03-03-2025 10:11:01 | No signal.",
    ]


def test_late_fetch_backfills_signals_preserves_decisions_and_replays_only_affected_period(
    spark, places, deliver, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", instruments=LISTED_INSTRUMENTS)
    replayed_ids = []
    original_replay = repair.replay_signals
    stream = TradingPipelineStream(*places, lambda: broker_records(spark, data_dir))
    warehouse = stream.warehouse
    deliver(
        stream,
        [
            make_fetch(30, RISEN_CHAIN),
            make_fetch(0, FLAT_CHAIN, underlying="XYZ"),
            make_fetch(DAY, FLAT_CHAIN),
        ],
    ).drain()
    for name in (
        "raw_snapshots",
        "rejected_snapshots",
        "processed_marks",
        "leg_quotes",
        "leg_signals",
    ):
        corrupt_date_partition(getattr(warehouse, name))
    for table in (warehouse.fetch_decisions, warehouse.outbox):
        corrupt_date_partition(table)

    def replay_spy(quotes, *args, **kwargs):
        replayed_ids.extend(collect_tuples(quotes, "snapshot_id"))
        return original_replay(quotes, *args, **kwargs)

    monkeypatch.setattr(repair, "replay_signals", replay_spy)
    drain_with_crash_and_restart(
        deliver(
            stream,
            [
                make_fetch(2 * DAY, FLAT_CHAIN),
                make_fetch(0, FLAT_CHAIN),
                make_fetch(45.123456, "<html>"),
            ],
        )
    )
    assert set(replayed_ids) == {(1,), (4,), (5,)}
    assert collect_tuples(
        read_days(warehouse.fetch_decisions, 0), "poll_id", "decision", "signal_id"
    ) == [
        (1, "NO_SIGNAL", None),
        (2, "NO_SIGNAL", None),
        (5, "NO_SIGNAL", None),
        (6, "ORDER", "1-0-ce"),
    ]
    assert collect_tuples(read_days(warehouse.outbox, 0), "poll_id", "polled_at") == [
        (6, at(45.123456))
    ]
    assert (
        len(
            list(
                Path(
                    warehouse.decision_log.folder.path, "trade_date=2025-03-04"
                ).iterdir()
            )
        )
        == 1
    )
    lines_per_day = collect_tuples(
        warehouse.decision_log.read().groupBy("trade_date").count(),
        "trade_date",
        "count",
    )
    assert [line_count for _, line_count in lines_per_day] == [4, 2, 2]
