"""Test skew handling when half the corpus is copies of one row; no single task may receive them all."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, spark_partition_id, when

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_document,
    fail_first_task_attempt,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    split_words,
)
from tickflow.llm.corpus import pack_rows, row_key
from tickflow.llm.mixing import sample_mixture, plan_mixture
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.repeated_rows import join_numbered, join_once
from tickflow.llm.sharding import with_shards
from tickflow.llm.staging import materialize_result

pytestmark = pytest.mark.usefixtures("large_plans")

NUM_COPIES = 600
DUPLICATE_DOC = make_document(None, make_text("repeated", 10))
UNIQUE_DOCS = make_documents(make_text(seed, 10) for seed in range(NUM_COPIES))


def max_partition_share(df: DataFrame) -> float:
    partition_counts = Counter(
        row["task"]
        for row in collect_records(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_joins_number_or_deduplicate_rows_with_skewed_keys_and_task_retries(spark):
    key = when(col("id") < 600, col("id") % 2).otherwise(col("id") % 100 + 2)
    skewed_df = spark.range(900).select(key.alias("key"))
    lookup_df = spark.range(1, 50).select(
        col("id").alias("key"), (-col("id")).alias("fact")
    )
    expected_deduplicated = [(key, -key) for key in range(1, 50)]
    expected_numbered = [
        (key, value, i)
        for key, value in expected_deduplicated
        for i in range(300 if key == 1 else 3)
    ]
    assert_same_rows(
        join_numbered(fail_first_task_attempt(skewed_df), lookup_df, skewed_df),
        expected_numbered,
    )
    assert_same_rows(
        join_once(fail_first_task_attempt(skewed_df), lookup_df, skewed_df),
        expected_deduplicated,
    )


@pytest.mark.parametrize("join", [join_once, join_numbered])
def test_join_shuffles_each_side_once_without_hot_keys(spark, join):
    packed_df = pack_rows(make_documents_df(spark, UNIQUE_DOCS), key=row_key())
    lookup_df = materialize_result(packed_df.select("key"), "facts")
    plan = (
        join(packed_df, lookup_df, lookup_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_sharding_spreads_duplicates_across_partitions_with_contiguous_slots(spark):
    docs = make_documents_df(spark, [DUPLICATE_DOC] * NUM_COPIES + UNIQUE_DOCS)
    sharded = with_shards(docs, 2)
    assert max_partition_share(sharded) < 0.3
    assert_same_rows(sharded.drop("shard", "slot"), docs)
    for shard in collect_records(
        sharded.groupBy("shard").agg(collect_list("slot").alias("slots"))
    ):
        assert sorted(shard["slots"]) == list(range(len(shard["slots"])))


def test_sampling_spreads_duplicates_across_partitions_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [DUPLICATE_DOC | {"lang": str(i)} for i in range(NUM_COPIES)] + UNIQUE_DOCS,
    )
    weights = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    mixture = sample_mixture(docs, plan_mixture(docs, weights, share=2.5))
    assert max_partition_share(mixture) < 0.3
    sampled_rows = collect_records(mixture)
    assert (
        sum(len(split_words(row["text"])) for row in sampled_rows)
        == 2.5 * 2 * NUM_COPIES * 10
    )
    sample_counts = Counter((row["doc_id"], row["lang"]) for row in sampled_rows)
    assert Counter(sample_counts.values()) == {2: NUM_COPIES, 3: NUM_COPIES}


@pytest.mark.parametrize(
    "rival", [[], [make_document(-1, DUPLICATE_DOC["text"] + " more")]]
)
def test_deduplication_keeps_one_copy_unless_near_duplicate_sorts_first(spark, rival):
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, [DUPLICATE_DOC] * NUM_COPIES + UNIQUE_DOCS + rival)
    )
    assert_same_rows(
        deduplicated, make_documents_df(spark, UNIQUE_DOCS + (rival or [DUPLICATE_DOC]))
    )
