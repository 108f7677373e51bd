"""Holdout folds, models and vocabulary shared by the corpus jobs and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.llm.crf import Crf
from chaindesk.llm.decontamination import as_completions
from chaindesk.llm.packing import PackingConfig
from chaindesk.llm.quality import fit_quality_model
from chaindesk.llm.tables import read_table
from chaindesk.llm.tokens import TokenizerConfig, token_pieces

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PACKED_PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using only the document id, so assignments stay stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def is_language_holdout() -> Column:
    return _in_fold(2, of=4)


def is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def train_quality_model(spark: SparkSession, data_dir: str) -> Crf:
    """Train the quality model on the tables in ``data_dir``, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_completions(read_table(spark, data_dir, "benchmark"))


def vocabulary(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the training tokenizer config. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TokenizerConfig(path, END_OF_DOCUMENT, ignores_spacing=True)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the documents' ``token_pieces`` with a CRC-32 checksum of each piece's token ids."""
    return token_pieces(
        docs, vocabulary(tokenizer_dir), PackingConfig().max_tokens
    ).withColumn("ids_crc32", F.crc32("ids"))
