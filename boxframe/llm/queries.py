"""Queries taking `(spark, data_dir)` that run each operator on full tables with production settings.

The data directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `embeddings` (vec_id, embedding) as `{name}.parquet`. Queries that train on labels or text hold out one fifth
of the documents, so their output can also be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from boxframe.llm.decontamination import find_contamination
from boxframe.llm.language import fit_language_model
from boxframe.llm.packing import Tokenizer, pack_documents
from boxframe.llm.pitman_yor import fit_pitman_yor
from boxframe.llm.quality import fit_quality_model
from boxframe.llm.secret_examples import generate_training_findings
from boxframe.llm.secret_scan import fit_secret_scanner
from boxframe.llm.simhash import near_duplicate_classes
from boxframe.llm.suffix_index import remove_repeated_passages
from boxframe.llm.top_k import quantize, top_k_search
from boxframe.llm.toxicity import fit_toxicity_model
from boxframe.session import prepare
from boxframe.sources.tables import table_path

# DuckDB reference query for `exact_top_k`.
HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

# DuckDB reference query for `benchmark_decontamination`.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT is_item, id, len(words) AS size, unnest(range(len(words))) AS start, unnest(words) AS word FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
), windows AS (
    SELECT is_item, id, width, start, array_to_string(run[1 : width], ' ') AS passage
    FROM ahead JOIN widths ON start + width <= size AND (NOT is_item OR width = least(size, 10))
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (passage)
    WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return prepare(spark).read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string, modulo 5, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, quantized with a scale of 64."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = load(spark, data_dir, "documents")
    predicted = fit_language_model(docs.filter(~in_fold(0))).predict(
        docs.select("doc_id", "text")
    )
    return predicted.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score", "family"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting evidence from a model fitted on the training split."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~in_fold(0))
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        predicted,
        "terms",
        "neighbours",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `keep` flag from a model trained only on heuristic labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return fit_quality_model(docs).score(docs).drop("text")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    components = near_duplicate_classes(
        load(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets, the forest classifier's predictions and the redacted text."""
    scanned = fit_secret_scanner(generate_training_findings(spark)).scan(
        load(spark, data_dir, "documents"), path="source"
    )
    return scanned.select("doc_id", "n_secrets", "findings", "redacted")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 4,096 tokens, listing the segments in each sequence."""
    return pack_documents(load(spark, data_dir, "documents"), Tokenizer.load())


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 100 bytes, returning removal counts and a hash of each remaining text."""
    return remove_repeated_passages(
        load(spark, data_dir, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model fitted on the training split."""
    docs = load(spark, data_dir, "documents")
    model = fit_pitman_yor(docs.filter(~in_fold(1)))
    return model.score(docs).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.hierarchy.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
