"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.crosscheck import duckdb_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "utf8",
        "lang": "utf8",
        "source": "utf8",
        "n_chars": "int64",
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """address block budget carried claims cohort component_id contaminated copies epoch
    folder group held_out kept license n_tokens n_words node score size toxic words x""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]


def words(seed: object, count: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic real text."""
    return Random(str(seed)).choices(VOCABULARY, _ZIPF_WEIGHTS, k=count)


def make_prose(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def split(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\r\n\x0b\x0c",
    -5: "one",
    -4: "ONE",
    -3: "\x00 no break 🙂 ÉTÉ été",
    -2: "w" * 70_000,
    -1: make_prose("very long", 25_000),
    2**62: None,
    2**63 - 1: "again " * 40,
}


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows with optional trailing ``lang`` and ``source``."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in padded_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def add_dirty_data(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with a null ID and conflicting column names to ``docs``."""
    duplicates_df = docs.filter("doc_id % 3 = 0")
    null_id_df = docs.filter("doc_id % 5 = 0").withColumn("doc_id", lit(None))
    dirty_df = docs.union(duplicates_df).union(null_id_df).coalesce(2)
    return dirty_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))


def run_reference_sql(
    name: str, texts: dict[int, str | None], **views: pa.Table
) -> list[tuple]:
    """Run the named DuckDB reference query over ``texts`` and return its rows."""
    connection = duckdb.connect()
    connection.register(
        "documents", pa.table({"doc_id": [*texts], "text": [*texts.values()]})
    )
    for view, table in views.items():
        connection.register(view, table)
    return connection.sql(duckdb_sql(name)).fetchall()
