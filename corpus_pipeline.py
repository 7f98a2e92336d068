"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.corpus import read_table
from tickflow.llm.decontamination import decontaminate
from tickflow.llm.mixing import assign_round_robin_weights, sample_mixture, plan_mixture
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.quality import filter_by_quality
from tickflow.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from tickflow.llm.sharding import with_shards
from tickflow.llm.staging import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their source.

    Null and empty texts are dropped. A null language or source forms its own group, and
    duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linked at 80% similarity of five-word shingles.

    The row with the lowest id is kept, nulls last. Duplicate rows collapse to one; null and empty
    texts are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Each row is checked on its text, regardless of id or duplicates. Null and empty texts are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, capped at three epochs.

    A null source forms its own group and duplicate rows each count. Null and empty texts
    contribute no words and are dropped.
    """
    return sample_mixture(
        docs, plan_mixture(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, replacing any columns of those names.

    Identical texts share a shard, as do null texts. Duplicate rows each get their own slot.
    """
    return with_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each to Parquet.

    Every stage reads texts of any length without truncation, passes extra columns through
    regardless of their names, and returns empty output for empty input.
    """
    scratch = ScratchTables(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
        scratch.drop(*previous_outputs)
        previous_outputs = [docs]
    return docs
