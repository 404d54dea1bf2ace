"""Corpus operators with their production settings. Each query takes a Spark session and a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.llm import (
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    site_templates,
    token_files,
    warc,
)
from signalcast.llm.text import null_to_empty
from signalcast.llm.tokenizing import Vocabulary
from signalcast.sources.tables import table_path
from signalcast.storage import files
from signalcast.storage.workspace import new_temp_path

N_SHARDS = 40
SHARD_DIMENSIONS = ["lang", "source", "n_chars"]
# Per-row storage overhead, excluding the text.
ROW_BYTES = 16

# DuckDB reference queries for the results that can be expressed in SQL.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM payloads
"""
EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same_text AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same_text AS (PARTITION BY content)
"""


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Load a table for expensive per-row work, repartitioning a single file with too few row groups to use all cores."""
    df = load(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    is_single_file = files.is_file(spark, table_path(data_dir, table))
    if (
        is_single_file
        and df.select(F.spark_partition_id()).distinct().count() < parallelism
    ):
        return df.repartition(parallelism)
    return df


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out for testing the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality_classifier.RuleEnsemble:
    """Train the quality classifier on the labelled ``docs`` that are not held out."""
    return quality_classifier.train(
        docs, load(spark, data_dir, "labels").filter(~is_held_out())
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against the thresholds for its language and source."""
    return quality_rules.evaluate_rules(load_texts(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the records recovered by the fault-tolerant reader."""
    output_dir = new_temp_path(spark, "web-archive")
    warc.write_archives(load(spark, data_dir, "pages"), f"{output_dir}/archives")
    read_result = warc.read_archives(
        spark, f"{output_dir}/archives", f"{output_dir}/loaded"
    )
    return warc.resolve_revisits(read_result.records).drop("url")


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Huffman-coded token files, read them back, and return their offsets and checksums."""
    output_dir = new_temp_path(spark, "token-files")
    token_files.write_tokens(
        load(spark, data_dir, "documents"), output_dir, Vocabulary()
    )
    tokens_df = token_files.read_tokens(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after collapsing whitespace, and identify the one to keep."""
    return exact_dedup.find_exact_duplicates(load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with cyclic source weights of 1, 2, 3."""
    sizes = mixing.compute_document_sizes(load_texts(spark, data_dir))
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes)).report(sizes)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the position of each chunk."""
    return packing.pack_documents(
        load(spark, data_dir, "documents"), Vocabulary()
    ).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their three-word shingles."""
    similarity = near_dedup.SimilarityConfig(shingle_words=3, percent=85)
    return near_dedup.find_near_duplicates(load_texts(spark, data_dir), similarity)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards balanced by row count and clustered by language, source and length, and return their rows."""
    output_dir = new_temp_path(spark, "shards")
    sharding.write_shards(
        load(spark, data_dir, "documents"),
        output_dir,
        SHARD_DIMENSIONS,
        N_SHARDS,
        size_hint="n_chars",
    )
    return sharding.read_shards(spark, output_dir).select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and score every document."""
    docs = load_texts(spark, data_dir)
    scored_df = train_classifier(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= quality_classifier.MIN_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site template boilerplate."""
    return site_templates.extract_main_text(load_texts(spark, data_dir, "pages"))
