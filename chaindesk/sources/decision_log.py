"""Text file storage for the decision log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.sources.folders import Folder, unique_name

_SCHEMA = "value string, trade_date date"


class DecisionLog:
    """A text log partitioned by trade date. Each partition is versioned by ``edition``, and reads use the latest.

    Writing one file per account and day would create millions of small files. Instead, each line is prefixed with its
    account ID and zero-padded line number, so ``grep`` followed by ``sort`` returns an account's daily log in order.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def publish(self, lines: DataFrame) -> None:
        """Publish a new version of each date in ``lines``, atomically per partition. Other dates are unchanged."""
        staging_dir = self.folder / "_staging" / unique_name("log")
        text = F.format_string("%d\t%010d\t%s", "account_id", "line_no", "line")
        by_date = lines.select(text.alias("value"), "trade_date").hint(
            "rebalance", "trade_date"
        )
        by_date.sortWithinPartitions("trade_date", "value").write.partitionBy(
            "trade_date"
        ).text(staging_dir.path)
        for name in _list_date_partitions(staging_dir):
            partition = self.folder / name
            partition.create()
            next_edition = 1 + max(
                (
                    int(edition.removeprefix("edition="))
                    for edition in partition.children()
                ),
                default=0,
            )
            (staging_dir / name).move_to(partition / f"edition={next_edition:06d}")

    def read(self) -> DataFrame:
        spark = self.folder.spark
        partitions = (self.folder / name for name in _list_date_partitions(self.folder))
        latest_paths = [
            (partition / max(editions)).path
            for partition in partitions
            if (editions := partition.children())
        ]
        if latest_paths:
            raw_lines = spark.read.load(
                latest_paths, "text", _SCHEMA, basePath=self.folder.path
            )
        else:
            raw_lines = spark.createDataFrame([], _SCHEMA)
        return raw_lines.select(
            "trade_date", F.split("value", "\t", 3).alias("fields")
        ).selectExpr(
            "bigint(fields[0]) AS account_id",
            "trade_date",
            "int(fields[1]) AS line_no",
            "fields[2] AS line",
        )


def _list_date_partitions(folder: Folder) -> list[str]:
    return [name for name in folder.children() if name.startswith("trade_date=")]
