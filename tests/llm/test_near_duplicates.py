"""Test near-duplicate clustering against a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    fail_first_task_attempt,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
)
from tickflow.llm import buckets, near_duplicates
from tickflow.llm.corpus import read_table
from tickflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tickflow.llm.queries import duplicate_classes
from tickflow.llm.tiles import Similarity

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force_clusters(rows: list[dict], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[i : i + shingle_size]) for i in starts}

    shingle_sets = [get_shingles(row["text"]) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    component_ids = [
        min({rows[i]["doc_id"] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row["doc_id"], len(shingles), component_id, component_id == row["doc_id"])
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = make_text(rng.random(), 1)
    return " ".join(words)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = collect_records(read_table(spark, sample_dir, "documents"))
    assert_same_rows(
        duplicate_classes(spark, sample_dir), brute_force_clusters(rows, 4)
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    at_threshold, below_threshold, chain = (
        make_text(seed, 400).split() for seed in ("edge", "under", "chain")
    )
    long_text = make_text("long", 100_000)
    texts = [
        *(
            " ".join(words)
            for words in (
                at_threshold[:104],
                at_threshold[:84],
                below_threshold[:104],
                below_threshold[:83],
            )
        ),
        *(" ".join(chain[i : i + 100]) for i in range(200, 0, -10)),
        *("One  two", "one\nTWO", "two one", "one", "É", "é", "la " * 50, "la " * 5),
        *(long_text, f"{make_text('start', 300)} {long_text}", long_text[:300_000]),
    ]
    rows = make_documents(texts) + make_edge_case_documents(make_text("shared", 900))
    actual = cluster_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = brute_force_clusters(rows, 5)
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert_same_rows(actual.select(COLUMNS), expected)


def test_clusters_match_brute_force_with_large_buckets_and_task_retries(
    spark, monkeypatch, tiny_broadcasts
):
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 100_000)
    rng = random.Random(3)
    base = make_text("base", 120)
    template = make_text("template", 100)
    templated_texts = [
        f"{template} {make_text(seed, rng.randint(9, 40))}" for seed in range(90)
    ]
    texts = [mutate_text(base, rng.randint(1, 5), rng) for _ in range(150)]
    texts += (
        templated_texts
        + [mutate_text(text, 2, rng) for text in templated_texts[:30]]
        + [make_text("copy", 30)] * 140
    )
    rng.shuffle(texts)
    rows = make_documents(texts)
    actual = cluster_near_duplicates(
        fail_first_task_attempt(make_documents_df(spark, rows))
    )
    assert_same_rows(actual.select(COLUMNS), brute_force_clusters(rows, 5))


def test_templated_pages_stay_distinct_without_two_sided_tiles(spark, monkeypatch):
    def spy_remaining_seats(*args):
        assignments = buckets.remaining_seats(*args)
        two_sided_counts.append(assignments.filter("side >= 0").count())
        return assignments

    two_sided_counts = []
    monkeypatch.setattr(near_duplicates, "remaining_seats", spy_remaining_seats)
    rows = make_documents(
        f"{make_text('template', 104)} {make_text(page, 15)}" for page in range(1500)
    )
    assert (
        cluster_near_duplicates(make_documents_df(spark, rows)).filter("kept").count()
        == 1500
    )
    assert two_sided_counts == [0]


def test_tile_assignments_grow_at_most_linearly_for_sparsely_linked_documents(
    spark, monkeypatch
):
    def spy_remaining_seats(*args):
        assignments = buckets.remaining_seats(*args)
        counts.append(assignments.count())
        return assignments

    counts = []
    rng = random.Random(7)
    base = make_text("base", 150)
    monkeypatch.setattr(near_duplicates, "remaining_seats", spy_remaining_seats)
    rows = make_documents(mutate_text(base, 3, rng) for _ in range(3200))
    subset_clusters, _ = (
        cluster_near_duplicates(
            make_documents_df(spark, input_rows), Similarity(words=4)
        )
        for input_rows in (rows[:800], rows)
    )
    assert_same_rows(
        subset_clusters.select(COLUMNS), brute_force_clusters(rows[:800], 4)
    )
    assert counts[1] <= 4 * counts[0]


@pytest.mark.parametrize(
    "cover", range(3), ids=["by deviation", "by band", "all in one"]
)
def test_each_blocking_strategy_finds_all_remaining_edges(spark, monkeypatch, cover):
    original_covers = buckets._covers
    monkeypatch.setattr(
        buckets, "_covers", lambda large_groups: [original_covers(large_groups)[cover]]
    )
    monkeypatch.setattr(buckets, "_FIRST_MARKS", 0)
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 100_000)
    rng = random.Random(11)
    base = make_text("base", 150)
    template = make_text("template", 100)
    texts = [mutate_text(base, rng.choice([3, 3, 4]), rng) for _ in range(300)]
    texts += [
        f"{template} {make_text(page, rng.randint(6, 24))}" for page in range(150)
    ]
    rows = make_documents(texts)
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), Similarity(words=4)
    )
    assert_same_rows(actual.select(COLUMNS), brute_force_clusters(rows, 4))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_text("text", 200)
    rows = make_documents([text, f"{text} more", make_text("other", 200), None, ""]) * 2
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, docs.filter("doc_id != 1").distinct())


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_lsh_bands_bound_false_negative_rate(percent):
    config = Similarity(percent=percent)
    assert (1 - (percent / 100) ** config.band_width) ** config.bands <= 1e-6
