"""Shared streaming infrastructure: file sources, checkpointing and state that persists across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chaindesk.schemas import INPUT_SCHEMAS, Schema, to_ddl
from chaindesk.settings import POLL_INTERVAL
from chaindesk.sources.folders import Folder
from chaindesk.sources.inputs import JSON_LINES_OPTIONS
from chaindesk.sources.scratch import short_lived_scratch
from chaindesk.sources.tables import KeyedTable
from chaindesk.sources.warehouse import Warehouse


class Inbox:
    """A landing directory with one subdirectory per input table. Files must be added atomically."""

    def __init__(
        self,
        folder: Folder,
        file_format: str = "parquet",
        max_files_per_batch: int | None = None,
    ):
        self.folder = folder
        self.file_format = file_format
        self._limits = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )

    def read(self, table: str) -> DataFrame:
        source = self.folder / table
        source.create()
        reader = self.folder.spark.readStream.options(
            recursiveFileLookup=True, **JSON_LINES_OPTIONS, **self._limits
        )
        return reader.load(source.path, self.file_format, to_ddl(INPUT_SCHEMAS[table]))


class MicroBatchStream(ABC):
    """Base class for streams that apply batch operators to each micro-batch.

    On restart, Spark retries an unfinished batch with the same batch ID. ``process`` must therefore be idempotent:
    it must read the state from before that batch ID, and all of its writes must be safe to retry.
    """

    name: str
    reads: str
    # Spark cannot prune columns through ``foreachBatch``, so each stream declares its required input columns.
    needs: Collection[str] = ("*",)

    def __init__(self, inbox: Inbox, warehouse: Warehouse):
        self.inbox = inbox
        self.warehouse = warehouse
        self.folder = warehouse.root / "streams" / self.name

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stream's tables."""

    def source(self) -> DataFrame:
        return self.inbox.read(self.reads).select(*self.needs)

    def start(self, every: timedelta | None = POLL_INTERVAL) -> StreamingQuery:
        """Start or resume from the checkpoint with trigger interval ``every``, or ``availableNow`` if it is ``None``."""
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self.source().writeStream.foreachBatch(self._run_batch).trigger(**trigger)
        )
        return writer.start(checkpointLocation=(self.folder / "progress").path)

    def drain(self) -> None:
        """Process all currently available files, then stop."""
        self.start(every=None).awaitTermination()

    def state(self, schema: Schema, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.folder / "state", schema, key)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.process(batch_df, batch_id)
