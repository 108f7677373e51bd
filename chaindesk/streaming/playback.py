"""Replay a recorded table into a stream's inbox, for backfills or testing against historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from chaindesk.operators.ordered import range_bucket
from chaindesk.sources.folders import unique_name
from chaindesk.sources.inputs import JSON_LINES_OPTIONS
from chaindesk.streaming.runner import MicroBatchStream, Inbox

DEFAULT_BATCH_COUNT = 3


def deliver_batches(
    inbox: Inbox,
    table: str,
    df: DataFrame,
    order: str,
    count: int = DEFAULT_BATCH_COUNT,
) -> Iterator[None]:
    """Deliver ``df`` in ``count`` batches range-partitioned by ``order``, yielding after each. Ties share a batch.

    Batches are written in parallel to a staging directory that the stream does not read, then moved in atomically.
    A rerun skips batches that are already in the inbox.
    """
    staging = inbox.folder / "_staging" / unique_name(table)
    target = inbox.folder / table
    bucketed_df = df.withColumn("part", range_bucket(df, order, count))
    bucketed_df.write.options(**JSON_LINES_OPTIONS).save(
        staging.path, inbox.file_format, partitionBy="part"
    )
    target.create()
    for batch_index in range(count):
        staged_dir = staging / f"part={batch_index}"
        delivery_dir = target / f"delivery-{batch_index:05d}"
        if staged_dir.exists() and not delivery_dir.exists():
            staged_dir.move_to(delivery_dir)
        yield


def replay_stream(
    stream: MicroBatchStream,
    df: DataFrame,
    order: str,
    count: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Run a stream over recorded rows, stopping after each delivery and restarting from its checkpoint."""
    for _ in deliver_batches(
        stream.inbox, stream.reads, df.select(*stream.needs), order, count
    ):
        stream.drain()
