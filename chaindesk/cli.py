"""The command line: list the jobs, run one, or start a stream."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from chaindesk.plans.catalog import jobs
from chaindesk.plans.inputs import broker_records, order_records
from chaindesk.session import build_session
from chaindesk.settings import POLL_INTERVAL, Breakout, Momentum
from chaindesk.sources.folders import Folder
from chaindesk.sources.inputs import list_available_inputs, validate_input_schemas
from chaindesk.sources.warehouse import Warehouse
from chaindesk.streaming.orders import (
    TradingPipelineStream,
    OrderDecisionStream,
    RequestTimeoutStream,
)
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

STREAMS = {
    "desk": TradingPipelineStream,
    "quote_ingest": QuoteIngestStream,
    "snapshot_signals": SnapshotSignalStream,
    "momentum_signals": partial(StrategySignalStream, strategy=Momentum()),
    "breakout_signals": partial(StrategySignalStream, strategy=Breakout()),
    "exit_alerts": ExitAlertStream,
    "order_decisions": OrderDecisionStream,
    "quote_board": QuoteBoardStream,
    "spot_bars": SpotBarStream,
    "silence_alerts": SilenceAlertStream,
    "unanswered_requests": RequestTimeoutStream,
}
# Loaders for the streams that also read tables from a data directory.
RECORD_LOADERS = {"desk": broker_records, "order_decisions": order_records}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        if args.out and "out_dir" not in inspect.signature(jobs()[args.job]).parameters:
            parser.error(f"{args.job} stores no tables; use --save to keep its result")
        _run_job(build_session(args.master), args)
    else:
        if args.stream in RECORD_LOADERS and not args.data:
            parser.error(f"{args.stream} needs --data")
        _run_stream(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chaindesk", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if it does not come from spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=jobs(), metavar="JOB", help="a name from 'list'")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--out", help="folder for the tables that the job stores")
    run.add_argument(
        "--save",
        help="new folder for the whole result as Parquet; without it, the first rows are shown",
    )

    stream = subparsers.add_parser(
        "stream", help="start a stream, or go on with a stopped one"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    stream.add_argument(
        "--out",
        required=True,
        help="folder for the stream's tables, state and progress",
    )
    stream.add_argument(
        "--data", help="folder of the tables on which orders are decided"
    )
    stream.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="format of arriving files",
    )
    trigger = stream.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every",
        type=float,
        default=POLL_INTERVAL.total_seconds(),
        help="seconds between batches",
    )
    trigger.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there have been processed",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    validate_input_schemas(spark, args.data, *list_available_inputs(spark, args.data))
    result_df = jobs()[args.job](
        spark, args.data, **({"out_dir": args.out} if args.out else {})
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_args = [
        Inbox(Folder(spark, args.inbox), args.format),
        Warehouse(spark, args.out),
    ]
    if args.stream in RECORD_LOADERS:
        stream_args.append(partial(RECORD_LOADERS[args.stream], spark, args.data))
    trigger_interval = None if args.once else timedelta(seconds=args.every)
    STREAMS[args.stream](*stream_args).start(trigger_interval).awaitTermination()
