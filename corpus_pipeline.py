"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage, which is materialized
as Parquet. All stages except the last preserve their input columns. `sf_dir` contains `documents.parquet` and
`benchmark.parquet`. Every stage processes text without truncation and returns empty output for empty input. Extra
columns never affect processing, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from boxframe.llm.decontamination import drop_contaminated
from boxframe.llm.language import fit_language_model
from boxframe.llm.packing import Tokenizer, pack_documents
from boxframe.llm.queries import load
from boxframe.llm.secret_examples import generate_training_findings
from boxframe.llm.secret_scan import fit_secret_scanner
from boxframe.llm.simhash import drop_near_duplicates
from boxframe.llm.stored import StoredTable


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows labeled with `lang`, and drop documents whose language it can't identify.

    Documents with null text or no letters are dropped, as are all documents if no row is labeled. A null `lang` alone
    does not cause a row to be dropped. Duplicate rows are either all kept or all dropped.
    """
    return fit_language_model(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster.

    Clusters are connected components of SimHash fingerprints linked by a Hamming distance of at most 4. Duplicate
    rows are collapsed to one, null IDs sort last, and documents with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Documents with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document and recompute `n_chars`. All rows are kept, and null text remains null."""
    redacted = fit_secret_scanner(generate_training_findings(spark)).redact(
        docs, path="source"
    )
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 `tokens`, one per row, with source documents listed in `pieces`.

    Null or empty text produces no tokens, and duplicate rows are packed once.
    """
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each intermediate table is deleted once the next is written."""
    docs = load(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = StoredTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
