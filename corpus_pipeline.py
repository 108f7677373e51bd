"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns a subset of its input rows with all columns unchanged, regardless of their names.

All stages treat null text as empty, drop rows with a null ID, and return empty output for empty input. Nulls in other
columns have no effect. Rows with the same ID are treated as one document; stages that deduplicate them keep the row
whose text sorts first.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaindesk.llm import production
from chaindesk.llm.decontamination import find_leaks
from chaindesk.llm.exact_dedup import exact_duplicates
from chaindesk.llm.near_dedup import near_duplicates
from chaindesk.llm.packing import pack_pieces
from chaindesk.llm.quality import MIN_GOOD_SCORE, text_quality
from chaindesk.llm.tables import read_table
from chaindesk.operators.sizing import spread
from chaindesk.sources.folders import Folder, unique_name
from chaindesk.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a model trained on ``sf_dir``. Duplicate rows get the same result."""
    score = text_quality("text", production.train_quality_model(spark, sf_dir))["score"]
    return spread(docs).filter(F.col("doc_id").isNotNull() & (score >= MIN_GOOD_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row for the largest ID in each group."""
    return _select_unique_documents(docs, exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep one row for each cluster's smallest ID.

    Documents with no words never match and are kept.
    """
    return _select_unique_documents(docs, near_duplicates(docs).filter("kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Empty texts are kept; duplicates get the same result."""
    contaminated_ids = materialize(
        find_leaks(docs, production.read_benchmark_items(spark, sf_dir)).select(
            "doc_id"
        )
    )
    return docs.filter(F.col("doc_id").isNotNull()).join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each chunk with its position and token ``ids``.

    Empty text yields only the end-of-document token. Duplicate rows are packed once.
    """
    return pack_pieces(production.checksummed_pieces(docs)).select(
        *production.PACKED_PIECE_COLUMNS, "ids"
    )


def _select_unique_documents(docs: DataFrame, retained_docs: DataFrame) -> DataFrame:
    """Return one row per ID in ``retained_docs``. Rows are wrapped in a struct to avoid column name collisions."""
    wrapped_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        retained_docs.select("doc_id"), "doc_id", "left_semi"
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        wrapped_df.withColumn("copy_no", row_num).filter("copy_no = 1").select("row.*")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written as Parquet and read by the next.

    Each stage writes to its own directory under ``out_dir``, or under ``spark.checkpoint.dir`` by default. Outputs are
    committed atomically, so rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_root = Folder(spark, out_dir) if out_dir else create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_root / name).exists():
            staging_dir = output_root / unique_name(f"_{name}")
            with short_lived_scratch():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(output_root / name)
        docs = spark.read.parquet((output_root / name).path)
    return docs
