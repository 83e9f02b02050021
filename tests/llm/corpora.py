"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from wattledger.duckdb_sql import load_statement

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' internal columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "_document",
    "Facts",
    "found",
    "result",
    "quality",
    "rank",
    "plan",
    "kept_text",
    "clean_text",
    "digests",
    "fingerprint",
    "keeper",
    "size",
    "extracted",
    "_salt",
    "a.b",
    "odd`name",
)


def prose(seed: int, num_words: int = 80) -> str:
    """Generate synthetic sentences that compress about as well as real prose. Different seeds share no passages."""
    rng = random.Random(seed)
    syllables = (
        "an ber co den el fi gor ha in ke lo mu nor o pre ra sen ti ul ve".split()
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": source[0] if source else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(zip(DOCUMENT_COLUMNS, types)))
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, a duplicate row, an ID with two texts, and extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, prose(4, 60_000)),
        (5, prose(5)),
        (5, prose(5)),
        (6, prose(6)),
        (6, prose(7)),
        (None, prose(8)),
        (None, None, None),
        (-(2**63), prose(9), None),
        (2**63 - 1, "Ünï😀code İ text\x00 " + prose(10)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMN_NAMES``, with its own name as the value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_unchanged(rows: list) -> None:
    """Assert that the collected rows preserve the values added by :func:`with_conflicting_columns`."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_matches_sql(result_df: DataFrame, name: str, **tables: DataFrame) -> None:
    """Assert that the result's leading columns match the output of the named SQL statement run on ``tables``."""
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    expected = connection.sql(load_statement(name))
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(result_df.select(expected.columns), expected.fetchall())
