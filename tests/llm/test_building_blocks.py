"""Tests for lookups, prefix sums, sketches and batch helpers against naive reference results."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_records
from tickflow.llm import quantile_sketch, setsketch
from tickflow.llm.batches import mix64, rebatch_by_key
from tickflow.llm.bloom import BloomFilter
from tickflow.llm.joins import lookup
from tickflow.llm.minimizers import find_minimizer_runs
from tickflow.llm.prefix_sums import with_prefix_sums
from tickflow.llm.staging import ScratchTables, materialize_result


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_with_hot_key_splitting_matches_plain_join(spark, tiny_broadcasts, how):
    skewed_key = when(col("id") % 2 == 0, 0).when(col("id") > 5, col("id") % 40)
    df = spark.range(300).withColumn("key", skewed_key)
    counts_df = materialize_result(
        df.filter("key < 30").groupBy("key").count(), "groups"
    )
    assert_same_rows(
        lookup(df, counts_df, "key", "count", how), df.join(counts_df, "key", how)
    )


def test_prefix_sums_span_partitions_and_scratch_tables_are_removed(spark):
    df = spark.range(25_000).withColumn("size", col("id") % 7).repartition(5)
    with ScratchTables(spark, "sums") as scratch:
        sums_df = with_prefix_sums(df, [desc("id")], {"before": col("size")}, scratch)
        actual = [row["before"] for row in collect_records(sums_df.orderBy(desc("id")))]
        files = [Path(uri.removeprefix("file:")) for uri in sums_df.inputFiles()]
    assert actual == [0, *accumulate(row_id % 7 for row_id in range(24_999, 0, -1))]
    assert files and not any(file.exists() for file in files)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BloomFilter(spark.range(5000)).probe(
        spark.range(105_000), "id", "possible"
    )
    candidates_df = probed_df.filter("possible")
    assert candidates_df.filter("id < 5000").count() == 5000
    assert candidates_df.filter("id >= 5000").count() < 300


def test_quantile_sketches_merge_exactly_and_stay_within_relative_error(spark):
    values_df = spark.range(1000).select(
        (col("id") % 3).alias("part"),
        lit(0).alias("whole"),
        F.pow("id", 2).alias("value"),
    )
    partial_sketches = quantile_sketch.sketch(values_df, ["whole", "part"], "value")
    merged = quantile_sketch.merge(partial_sketches, ["whole"])
    assert_same_rows(merged, quantile_sketch.sketch(values_df, ["whole"], "value"))
    quantiles = {"least": 0.0, "median": 0.5, "most": 1.0}
    estimates = (
        quantile_sketch.estimate_quantiles(merged, ["whole"], quantiles)
        .select(*quantiles)
        .first()
    )
    assert list(estimates) == pytest.approx(
        [0, 499**2, 999**2], rel=quantile_sketch.RELATIVE_ERROR
    )


def build_sketches(*sets: range, num_registers: int = 2048) -> np.ndarray:
    hashes = mix64(np.concatenate([np.array(elements, np.uint64) for elements in sets]))
    return setsketch.build_set_sketches(
        hashes, np.array([len(elements) for elements in sets]), num_registers
    )


def test_merged_set_sketches_equal_sketch_of_union():
    left, right, union, empty = build_sketches(
        range(3), range(2, 9000), range(9000), range(0)
    )
    assert (setsketch.merge(left, right) == union).all()
    assert (setsketch.merge(left, empty) == build_sketches(range(3))[0]).all()


@pytest.mark.parametrize(
    "other", [range(1000), range(800), range(500, 2500), range(1000, 1400)]
)
def test_jaccard_estimate_maximizes_likelihood_and_is_close_to_exact_value(other):
    reference = range(1000)
    left, right = build_sketches(reference, other)
    estimate = setsketch.estimate_jaccard(left, right, len(reference), len(other))
    assert estimate == pytest.approx(
        len({*reference} & {*other}) / len({*reference, *other}), abs=0.03
    )

    u = len(reference) / (len(reference) + len(other))
    base = setsketch.BASE
    jaccard_grid = np.linspace(0, min(u / (1 - u), (1 - u) / u), 5000, endpoint=False)
    p_greater, p_less = (
        -np.log(1 - fraction * (base - 1) / base) / np.log(base)
        for fraction in (u - (1 - u) * jaccard_grid, 1 - u - u * jaccard_grid)
    )
    p_equal = 1 - p_greater - p_less
    outcomes = (
        (left > right, p_greater),
        (left < right, p_less),
        (left == right, p_equal),
    )
    log_likelihood = sum(
        mask.sum() * np.log(probability) for mask, probability in outcomes
    )
    assert estimate == pytest.approx(jaccard_grid[log_likelihood.argmax()], abs=0.002)


def test_identical_windows_get_same_label_across_minimizer_runs():
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"ab", [9, 1], k=size)) for size in (20, 21, 70_000, 300)
    ]
    label_by_window, total_windows = {}, 0
    for text_index, start, count, label in zip(
        *find_minimizer_runs(pa.array(texts), 20, 9)
    ):
        windows = {
            texts[text_index][offset : offset + 20]
            for offset in range(start, start + count)
        }
        assert len(windows) == count
        assert all(
            label_by_window.setdefault(window, label) == label for window in windows
        )
        total_windows += count
    assert total_windows == sum(len(text) - 19 for text in texts)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 20])
def test_rebatch_by_key_keeps_each_key_in_one_batch(batch_rows):
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys, "data": ["abc"] * len(keys)}).to_batches(
        batch_rows
    )
    groups = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", "data", 7)
    ]
    assert sum(groups, []) == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))
