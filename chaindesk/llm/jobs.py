"""Corpus jobs. Each job applies one operator with production settings to a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.llm import production, warc
from chaindesk.llm.chunk_dedup import remove_repeated_passages
from chaindesk.llm.decontamination import flag_contaminated
from chaindesk.llm.exact_dedup import exact_duplicates
from chaindesk.llm.language import fit_language_model, identify_languages
from chaindesk.llm.line_dedup import remove_boilerplate
from chaindesk.llm.near_dedup import NearDedupConfig, near_duplicates
from chaindesk.llm.packing import pack_pieces
from chaindesk.llm.quality import MIN_GOOD_SCORE, score_quality
from chaindesk.llm.secret_scan import BASE_RULES, find_secrets
from chaindesk.llm.tables import read_table
from chaindesk.sources.folders import Folder
from chaindesk.sources.scratch import create_scratch_folder


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC bundles, read them back, and return record and payload metadata per page."""
    archive = Folder(spark, out_dir) if out_dir else create_scratch_folder(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), archive)
    metadata = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.resolve_revisits(
        warc.read_records(archive).withColumns(metadata).drop("payload", "url"),
        *metadata,
    )
    return records.select("page_id", *metadata, "record_type", "refers_to")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, plus counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        production.read_benchmark_items(spark, data_dir),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the highest id in each group as kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of 4-word shingles and mark the lowest id per cluster as kept."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), NearDedupConfig(shingle_words=4)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language classifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = production.is_language_holdout()
    predictions = identify_languages(docs, fit_language_model(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model with 20% of the labels held out and score every document."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        production.train_quality_model(spark, data_dir),
    )
    is_holdout = production.is_quality_holdout()
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources from each document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"), site="source")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece's placement and checksum."""
    pieces = production.checksummed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids")).select(*production.PACKED_PIECE_COLUMNS)
