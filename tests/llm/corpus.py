"""Helpers for building small test corpora. All texts, languages and insults are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th ing er wh ou ed ly st ea an".split(),
    "de": "sch ung er ei ch ge ü st pf an".split(),
    "fr": "eau oi que é ment ou le è ai re".split(),
    "es": "ción os que ñ mente ado la í ue re".split(),
    "xx": "ки то ва ры но за лу ми".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score keep row digest fingerprint place start windows prefix shard path terms family Redacted a.b".split()

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: object, num_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, wordless texts, very long texts and words, duplicate texts and rows, and a reused ID."""
    return [
        (-5, generate_text("negative")),
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "Word"),
        (5, "12 345 !?"),
        (6, generate_text("repeated")),
        (6, generate_text("repeated")),
        (7, generate_text("repeated")),
        (8, generate_text("long", 110_000)),
        (9, "x" * 70_000),
        (10, "É é \x00 日本語 🙂 İß " * 30),
        (11, generate_text("one version")),
        (11, generate_text("another version")),
        (None, generate_text("nameless")),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from tuples containing the leading columns of `DOCUMENT_SCHEMA`."""
    return spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def sql_rows(data_dir: str, query: str, *table_names: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query)).to_pylist()


def restore_doc_id(doc_id: int | None) -> int | None:
    """Return the original document ID, mapping the surrogate key for a null ID back to None."""
    return None if doc_id is None or doc_id >= 2**62 else doc_id
