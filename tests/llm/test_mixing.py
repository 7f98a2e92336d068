"""Tests for source mixing against a reference loop that redistributes the word budget."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    count_shuffled_documents,
    fail_first_task_attempt,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tickflow.llm.corpus import read_table
from tickflow.llm.mixing import assign_round_robin_weights, sample_mixture, plan_mixture
from tickflow.llm.queries import source_mixture
from tickflow.llm.staging import materialize_result


def count_words_by_source(rows: list[dict]) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    return word_counts


def compute_expected_targets(rows: list[dict]) -> dict:
    word_counts = count_words_by_source(rows)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (word_counts.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * word_counts[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


def test_sample_corpus_plan_meets_targets_to_nearest_word(spark, sample_dir):
    rows = collect_records(read_table(spark, sample_dir, "documents"))
    plan = {
        row["doc_id"]: row for row in collect_records(source_mixture(spark, sample_dir))
    }
    targets = compute_expected_targets(rows)
    word_counts = count_words_by_source(rows)
    planned_words = Counter()
    for row in rows:
        plan_row = plan[row["doc_id"]]
        source = row["source"]
        assert (plan_row["size"], plan_row["source_size"]) == (
            len(split_words(row["text"])),
            word_counts[source],
        )
        assert plan_row["target"] == pytest.approx(targets[source])
        epochs = targets[source] // word_counts[source]
        assert (
            epochs * plan_row["size"]
            <= plan_row["taken"]
            <= min(epochs + 1, 3) * plan_row["size"]
        )
        planned_words[source] += plan_row["taken"]
    assert planned_words == pytest.approx(targets, abs=0.5)


def test_epoch_caps_cascade_with_long_texts_and_edge_case_rows(spark, tiny_broadcasts):
    rows = make_edge_case_documents("text") + make_documents(
        [make_text("long", 60_000)], 500, source="é"
    )
    rows += make_documents([None], 600, source="blank")
    for source, num_words in (
        ("Z", 10),
        ("a", 130),
        ("b", 160),
        ("😀", 900),
        ("￮", 700),
    ):
        rows += make_documents(
            (make_text(seed, num_words) for seed in range(40)), source=source
        )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    mixture = sample_mixture(
        docs, plan_mixture(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    )
    assert mixture.columns == docs.columns
    sampled_rows = collect_records(mixture)
    targets = compute_expected_targets(rows)
    assert {
        source: count_words_by_source(sampled_rows)[source] for source in targets
    } == pytest.approx(targets, abs=0.5)
    assert all(row["n_chars"] == len(row["text"]) for row in sampled_rows)
    original_texts = {row["text"] for row in rows}
    assert (
        max(
            Counter(
                row["source"]
                for row in sampled_rows
                if row["text"] not in original_texts
            ).values()
        )
        == 1
    )


def test_plan_depends_on_seed_but_not_on_partitioning_or_task_retries(spark):
    rows = make_documents(make_text(seed, 10) for seed in range(50)) + make_documents(
        ["a b"], 50, source="other"
    )
    docs = make_documents_df(spark, rows)
    weights = spark.createDataFrame(
        [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    plan = plan_mixture(docs, weights, share=0.5)
    assert_same_rows(
        plan,
        plan_mixture(fail_first_task_attempt(docs).repartition(7), weights, share=0.5),
    )
    assert not plan.exceptAll(plan_mixture(docs, weights, share=0.5, seed=1)).isEmpty()
    assert_same_rows(plan.groupBy("target").sum("taken"), [(251.0, 251), (0.0, 0)])


@pytest.mark.parametrize(
    ("share", "seed"), [(0.4, 7), (1.0, 0), (1.7, 2**40), (5.0, -1)]
)
def test_sample_matches_plan_and_shuffles_only_cutoff_documents(
    spark, large_plans, share, seed
):
    rows = make_edge_case_documents("text") + make_documents(
        [make_text("unwanted", 9)], 900, source="unweighted"
    )
    rows += make_documents((make_text(i, i % 17) for i in range(200)), source="books")
    docs = materialize_result(make_documents_df(spark, rows), "documents")
    weight_rows = [("web", 1.0), ("books", 5.0), (None, 0.5)]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    plan = plan_mixture(docs, weights, share, seed=seed)
    mixture = sample_mixture(docs, plan)
    planned_words = Counter()
    sampled_words = Counter()
    for row in collect_records(plan):
        planned_words[row["doc_id"]] += row["taken"]
    for row in collect_records(mixture):
        assert split_words(row["text"])
        sampled_words[row["doc_id"]] += len(split_words(row["text"]))
    assert sampled_words == planned_words
    # There are four cutoffs. One falls on a duplicated row, whose two copies are shuffled twice.
    assert count_shuffled_documents(mixture) <= 3 + 2 * 2


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    plan = plan_mixture(docs, assign_round_robin_weights(docs, (1, 2)))
    assert plan.isEmpty()
    assert sample_mixture(docs, plan).isEmpty()
