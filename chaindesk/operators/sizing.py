"""Input size estimation, partition sizing and skew handling. These affect query plans but never results."""

import math
from collections.abc import Callable, Sequence
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.columns import ColumnOrName
from chaindesk.sources.folders import Folder

Transform = Callable[[DataFrame], DataFrame]

# Maximum rows per group to sort in a single task.
MAX_GROUP_ROWS = "spark.chaindesk.maxGroupRows"
# Maximum rows per group to join directly to another table.
MAX_PAIRED_ROWS = "spark.chaindesk.maxPairedRows"
# Target average rows per task for shuffles sized by row count.
ROWS_PER_TASK = "spark.chaindesk.rowsPerTask"
_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 5_000_000,
    MAX_PAIRED_ROWS: 500,
    ROWS_PER_TASK: 250_000,
}

_SAMPLED_ROWS_AT_LIMIT = 50
_SMALL_SPLIT_BYTES = 4 * 1024 * 1024
# Maximum Parquet footers to read per table when checking whether an input is too small to be skewed.
_MAX_FOOTERS = 64
# Above this many skewed keys, all keys are treated as skewed.
_MAX_SKEWED_KEYS = 10_000


def _get_leaf_relations(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the DataFrame's source files and tables from plan statistics, without running a job."""
    return sum(
        int(str(source.computeStats().sizeInBytes()))
        for source in _get_leaf_relations(df)
    )


def estimate_input_rows(df: DataFrame, estimate: bool = False) -> float:
    """Return the row count of the DataFrame's source files and tables, or infinity if that would require a job.

    Byte size is a poor proxy because duplicates compress to almost nothing. With ``estimate``, the count for a table
    with many files is extrapolated from an evenly spaced sample of them.
    """
    total, weights = 0, {}
    for source in _get_leaf_relations(df):
        if (row_count := source.computeStats().rowCount()).isDefined():
            total += int(str(row_count.get()))
        elif (
            source.nodeName() == "LogicalRelation"
            and source.relation().toString() == "parquet"
        ):
            paths = source.relation().inputFiles()
            num_files = len(paths)
            if num_files > _MAX_FOOTERS and not estimate:
                return math.inf
            sample_size = min(num_files, _MAX_FOOTERS)
            weights |= {
                paths[i * num_files // sample_size]: num_files / sample_size
                for i in range(sample_size)
            }
        elif (max_rows := source.maxRows()).isDefined():
            total += max_rows.get()
        else:
            return math.inf
    weighted_counts = (
        weight * _read_footer_row_count(Folder(df.sparkSession, unquote(file)))
        for file, weight in weights.items()
    )
    return total + round(sum(weighted_counts))


def _read_footer_row_count(file: Folder) -> int:
    reader_class = getattr(
        file.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    )
    with closing(
        reader_class.open(file.spark._jsc.hadoopConfiguration(), file.resolve()[1])
    ) as reader:
        return reader.getRecordCount()


def get_row_limit(df: DataFrame, setting: str) -> int:
    """Read a row limit from the DataFrame's session config, falling back to its default."""
    return int(df.sparkSession.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_skewed_keys(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    within: Sequence[ColumnOrName] = (),
    setting: str = MAX_GROUP_ROWS,
) -> Column | None:
    """Return a predicate for keys estimated by sampling to exceed the configured row limit, or ``None`` if none do.

    With ``within``, rows are counted per key and those columns. The predicate may have false positives, but always
    matches either all rows of a key or none. An input too small to exceed the limit is not scanned.
    """
    limit = get_row_limit(df, setting)
    if estimate_input_rows(df) <= limit:
        return None
    key_hash = F.xxhash64(F.lit(0), *keys)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sample = df.select(
        key_hash.alias("key"), F.xxhash64(F.lit(0), *within).alias("part")
    ).sample(fraction, seed=0)
    skewed_groups = (
        sample.groupBy("key", "part").count().filter(F.col("count") > limit * fraction)
    )
    skewed_keys = skewed_groups.select("key").orderBy("key").head(_MAX_SKEWED_KEYS + 1)
    if not skewed_keys:
        return None
    return (
        F.lit(True)
        if len(skewed_keys) > _MAX_SKEWED_KEYS
        else key_hash.isin(sorted({row.key for row in skewed_keys}))
    )


def is_skewed(
    df: DataFrame, group_keys: Sequence[ColumnOrName], setting: str = MAX_GROUP_ROWS
) -> bool:
    """Return whether ``detect_skewed_keys`` finds any skewed group."""
    return detect_skewed_keys(df, group_keys, setting=setting) is not None


def transform_by_skew(
    df: DataFrame,
    skew_filter: Column | None,
    default_transform: Transform,
    skew_transform: Transform,
) -> DataFrame:
    """Apply ``skew_transform`` to rows with skewed keys and the cheaper, equivalent ``default_transform`` to the rest."""
    if skew_filter is None:
        return default_transform(df)
    return default_transform(df.filter(~skew_filter)).unionByName(
        skew_transform(df.filter(skew_filter))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the input is large enough for a split per core.

    Documents compress so well that a single small file can be expensive to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_input_bytes(df) < cores * _SMALL_SPLIT_BYTES
        else df
    )


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int | None:
    """Return the task count for up to ``fan_out`` output rows per input row, or ``None`` if the size is small or unknown."""
    base_tasks = estimate_input_rows(df, estimate=True) / get_row_limit(
        df, ROWS_PER_TASK
    )
    if (
        1 < base_tasks < math.inf
        and base_tasks * fan_out > df.sparkSession.sparkContext.defaultParallelism
    ):
        return math.ceil(base_tasks * fan_out)
    return None


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input row count to keep per-task memory stable.

    Adaptive query execution (AQE) coalesces partitions by compressed size, which can give a task millions of rows to
    sort, so it is relied on only for inputs of small or unknown size. If given, ``sized_by`` is counted instead of ``df``.
    """
    num_partitions = estimate_task_count(df if sized_by is None else sized_by)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Rebalance a per-key summary before joining it back to rows that may contain a hot key.

    Adaptive query execution splits a hot key across tasks only if it shuffles both sides of the join. The summary is
    still partitioned by its key, which would prevent that.
    """
    return summary.hint("rebalance")
