"""Test sharding against optimal partitions found by dynamic programming or brute-force search."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
)
from tickflow.llm import minimax
from tickflow.llm.corpus import read_table
from tickflow.llm.queries import shard_assignment
from tickflow.llm.sharding import assign_shards, with_shards, write_shards


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def solve(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        cuts = range(start, len(prefix_sums))
        return min(
            max(prefix_sums[cut] - prefix_sums[start], solve(cut, remaining_shards - 1))
            for cut in cuts
        )

    return solve(0, num_shards)


def compute_shard_sizes(spark, sizes: list[int], num_shards: int) -> list[int]:
    table = pa.table(
        {"offset": list(accumulate(sizes)), "rows": range(1, len(sizes) + 1)}
    )
    cuts = minimax.minimax_cuts(spark.createDataFrame(table), num_shards)
    return [sum(sizes[start:end]) for start, end in pairwise([0, *cuts, len(sizes)])]


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(6))
def test_max_shard_size_is_optimal_with_coarse_initial_resolution(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(minimax, "_FIRST_BITS", 1)
    monkeypatch.setattr(minimax, "_ZOOM_BITS", 2)
    monkeypatch.setattr(minimax, "_NEIGHBOURS", 1)
    rng = random.Random(seed)
    sizes = [int(8 * rng.paretovariate(0.8 + seed)) for _ in range(300)]
    num_shards = [7, 7, 2, 1, 12, 5][seed]
    shard_sizes = compute_shard_sizes(spark, sizes, num_shards)
    assert len(shard_sizes) == num_shards and max(shard_sizes) == min_shard_capacity(
        sizes, num_shards
    )


@pytest.mark.parametrize("place", [0, 45, 90])
def test_oversized_group_leaves_no_shard_empty(spark, place):
    sizes = [10] * 90
    sizes.insert(place, 500)
    shard_sizes = sorted(compute_shard_sizes(spark, sizes, 10))
    assert shard_sizes[-1] == 500 and shard_sizes[0] >= 80 and shard_sizes[-2] <= 120


def test_sample_corpus_shards_are_balanced_and_colocate_identical_texts(
    spark, sample_dir
):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = collect_records(shard_assignment(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert_contiguous_slots(rows)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes, group_sizes = Counter(), Counter()
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
        group_sizes[texts[row["doc_id"]]] += row["size"]
    assert set(shard_sizes) == set(range(24))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )


def test_handles_long_texts_and_edge_cases_with_more_shards_than_groups(spark):
    rows = make_documents([make_text("long", 200_000)]) + make_edge_case_documents(
        "text"
    )
    actual = assign_shards(with_conflicting_columns(make_documents_df(spark, rows)), 24)
    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(actual.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(collect_records(actual))


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = make_documents(
        make_text(seed % 50, 20) for seed in range(200)
    ) + make_edge_case_documents("text")
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    write_shards(with_shards(docs, 3), str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot"), docs
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_supports_custom_grouping_column(spark):
    rows = [
        row for source in "abcd" for row in make_documents(["same"] * 5, source=source)
    ]
    sharded = with_shards(make_documents_df(spark, rows), 4, group="source")
    assert sharded.select("source", "shard").distinct().count() == 4
    assert sharded.select("shard", "slot").distinct().count() == 20


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 24).isEmpty()
