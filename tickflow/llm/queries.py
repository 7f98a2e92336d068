"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, sha2, size, transform, when

from tickflow.llm.corpus import read_table
from tickflow.llm.decontamination import flag_contamination
from tickflow.llm.mixing import assign_round_robin_weights, plan_mixture
from tickflow.llm.near_duplicates import cluster_near_duplicates
from tickflow.llm.quality import evaluate_quality
from tickflow.llm.repeats import cut_repeats
from tickflow.llm.secret_scan import BASE_PATTERNS, find_secrets, scan_key
from tickflow.llm.sharding import assign_shards
from tickflow.llm.spans import build_span_report
from tickflow.llm.tiles import Similarity

NUM_SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as written or with other values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share 80% of their four-word shingles."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(words=4)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it meets its source's quality thresholds."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document, treating each document as a repository owned by its source.

    Base pattern spans cover the full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    start = when(col("base"), col("match_start")).otherwise(col("start"))
    spans = find_secrets(docs).withColumn("start", start)
    status_filters = {
        f"n_{status}": col("status") == status for status in ("live", "example")
    }
    return build_span_report(
        docs,
        scan_key(),
        spans,
        list(BASE_PATTERNS),
        by_kind=False,
        counts=status_filters,
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts together."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Undefined for size-based sharding, where adding a shard moves every boundary.
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a mixture the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mixture(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the rest."""
    span_lengths = transform("spans", lambda span: span["end"] - span["start"])
    return cut_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
