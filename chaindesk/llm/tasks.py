"""Helpers for running Python and NumPy code in Spark tasks, using Arrow and size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from chaindesk.functions.columns import ColumnOrName
from chaindesk.llm.tables import utf8
from chaindesk.operators.sizing import get_shuffle_partitions

Item = TypeVar("Item")

# Approximate bytes of text per batch. Kept small because intermediate arrays are many times the size of the input.
BATCH_BYTES = 1 << 20
_ITEM_OVERHEAD = 64
_CONVERSION_BATCH_ROWS = 512


def batch_by_size(
    items: Iterable[Item],
    size_fn: Callable[[Item], int] = len,
    target_bytes: int = BATCH_BYTES,
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each once its size reaches or exceeds ``target_bytes``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item) + _ITEM_OVERHEAD
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def row_bytes(row: tuple) -> int:
    """Estimate a row's size in bytes from its string, binary and array values."""
    sized_values = (
        value for value in row if isinstance(value, bytes | str | np.ndarray)
    )
    return sum(
        value.nbytes if isinstance(value, np.ndarray) else len(value)
        for value in sized_values
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CONVERSION_BATCH_ROWS):
            columns = batch.slice(start, _CONVERSION_BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition, streaming rows in and out as tuples."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batch_by_size(transform(iter_rows(batches)), row_bytes):
            yield pa.record_batch(
                list(zip(*output_rows, strict=True)), schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def map_texts(
    text: ColumnOrName, batch_fn: Callable[[list[bytes]], Iterable], result_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of texts in an Arrow UDF. It returns one value per text; tuples become structs."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        py_texts = (text.as_py() for text in texts)
        return pa.array(
            [value for batch in batch_by_size(py_texts) for value in batch_fn(batch)],
            arrow_type,
        )

    return text_udf(utf8(text))


def sort_partitions_by_id(df: DataFrame) -> DataFrame:
    """Sort each partition by id so that tasks that combine rows produce deterministic output on retry."""
    return df.sortWithinPartitions("doc_id", "text")


def repartition_for_compute(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition small but compute-heavy data explicitly so that Spark does not coalesce it into a few tasks."""
    return df.repartition(get_shuffle_partitions(df), *keys)
