"""Builders for small test corpora. All texts, sites and labels are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaindesk.llm.tables import SCHEMAS

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]
_SHORT_WORDS = ["a", "of", "to", "the", "and", "in"]


def words(random: Random, count: int) -> list[str]:
    def random_word() -> str:
        return "".join(random.choices(_SYLLABLES, k=random.randint(2, 4)))

    return [
        random.choice(_SHORT_WORDS) if random.random() < 0.25 else random_word()
        for _ in range(count)
    ]


def random_text(random: Random, count: int) -> str:
    return " ".join(words(random, count))


def paragraphs(random: Random, count: int) -> str:
    """Generate `count` lines of complete sentences."""

    def random_line() -> str:
        return " ".join(
            random_text(random, random.randint(4, 14)).capitalize() + "."
            for _ in range(random.randint(1, 5))
        )

    return "\n".join(random_line() for _ in range(count))


def junk(random: Random, count: int) -> str:
    """Generate low-quality lines with a single type of noise: uppercase, symbols or repeated words."""
    add_noise = random.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word}$$$",
            lambda word: f"{word} " * 9,
        ]
    )
    return "\n".join(
        " ".join(map(add_noise, words(random, random.randint(8, 30))))
        for _ in range(count)
    )


def edited(random: Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    parts = text.split(" ")
    for position in random.sample(range(len(parts)), n_edits):
        parts[position] = f"edit{random.randrange(10**6)}"
    return " ".join(parts)


def make_arrow_table(table: str, rows: Iterable[dict | str | None]) -> pa.Table:
    """Build an Arrow table. A scalar is used as the row's text; ids default to the row index, other fields to null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return pa.Table.from_pylist(
        [{schema.names[0]: index} | row for index, row in enumerate(rows)], schema
    )


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[dict | str | None]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    return make_table_df(spark, "documents", rows)


def write_corpus(data_dir: Path, **tables: Iterable[dict | str | None]) -> str:
    """Write all corpus tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_sorted(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect all rows as dicts, sorted by `sort_cols` (the first column by default)."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: [row[name] for name in sort_cols or df.columns[:1]],
    )


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "score kept keep_id group_size component_id label node root bucket block content level leader hood site line lines "
    "spans start size length offset piece ids sequence_id digest payload original quality prediction leaks row copy_no "
    "text_hash place rule_0 draw y"
).split()

DUPLICATE_TEXT = paragraphs(Random(1), 4)
VERY_LONG_TEXT = paragraphs(Random(2), 7000)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents(
    spark: SparkSession, long_text: str = VERY_LONG_TEXT
) -> DataFrame:
    """Build documents with null (id -1), empty (0), blank (1) and very long text, a duplicate row (2) and a null id."""
    rows = [
        {"doc_id": -1},
        {"doc_id": 0, "text": "", "source": "a"},
        {"doc_id": 1, "text": " \t\r\n "},
        *[{"doc_id": 2, "text": DUPLICATE_TEXT, "lang": "xx", "source": "a"}] * 2,
        {"doc_id": 2**63 - 1, "text": long_text},
        {"doc_id": None, "text": DUPLICATE_TEXT, "source": "b"},
    ]
    return with_conflicting_columns(documents(spark, rows))


EDGE_CASE_IDS = [-1, 0, 1, 2, 2, 2**63 - 1]
