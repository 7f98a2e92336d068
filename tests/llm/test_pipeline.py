"""Test each corpus pipeline stage on a synthetic corpus with injected bad records."""

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tickflow.llm.corpus import TABLES
from tickflow.llm.staging import materialize_result

BENCHMARK_ITEM = make_text("benchmark item", 20)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    items = spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rows = make_documents((make_text(seed, 100) for seed in range(60)), source="books")
    rows += make_documents([make_text("long", 50_000)], 60) + make_edge_case_documents(
        "text"
    )
    bad_texts = [make_text("short", 9), make_text("loud", 99).upper()]
    bad_texts += [f"{make_text(7, 100)} more", f"{make_text('x', 90)} {BENCHMARK_ITEM}"]
    outputs = [
        with_conflicting_columns(
            make_documents_df(
                spark, rows + make_documents(bad_texts, 100, source="books")
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_result(stage(spark, outputs[-1], data_dir), "stage"))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    stage_records = [collect_records(output) for output in outputs]
    doc_ids = [{row["doc_id"] for row in records} for records in stage_records]
    assert [doc_ids[i] - doc_ids[i + 1] for i in range(3)] == [
        {-3, -2, -1, 100, 101},
        {102},
        {103},
    ]
    assert [row["doc_id"] for row in stage_records[2]].count(9001) == 1

    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in stage_records[i]) for i in (3, 4)
    )
    assert words_after == pytest.approx(words_before, abs=2)
    assert sum(row["source"] == "books" for row in stage_records[4]) == 3 * 60
    assert_same_rows(outputs[5].drop("shard", "slot"), outputs[4])
    assert outputs[5].select("shard", "slot").distinct().count() == len(
        stage_records[4]
    )


def test_empty_corpus_returns_no_rows_with_shard_columns(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert (
        result.columns == [*TABLES["documents"], "shard", "slot"] and result.isEmpty()
    )
