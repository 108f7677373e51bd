"""Corpus table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.functions.columns import ColumnOrName, as_column

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{data_dir.rstrip('/')}/{table}.parquet"
    )


def null_as_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return null_as_empty(text).cast("binary")


def select_with_doc_id(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``doc_id`` and the given columns, dropping rows with a null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), *columns
    )


def text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded ``text``, dropping rows with a null id."""
    return select_with_doc_id(docs, utf8("text").alias("text"))
