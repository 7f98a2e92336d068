"""End-to-end tests for the corpus CLI. All texts, numbers and credentials are synthetic."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, make_documents, make_text
from tests.llm.test_derivatives import make_response_record
from tests.llm.test_pii import LABELLED_SCHEMA, labelled
from tickflow.llm.commands import main
from tickflow.llm.warc import read_archives


@pytest.fixture
def run(tmp_path):
    """Provide a CLI runner that writes DataFrame options to Parquet and returns the output path."""
    paths = (str(tmp_path / str(index)) for index in count())

    def to_cli_value(value: object) -> object:
        if not isinstance(value, DataFrame):
            return value
        path = next(paths)
        value.write.parquet(path)
        return path

    def run_command(name: str, **options: object) -> str:
        options = {"output": next(paths)} | options
        main(
            [
                name,
                *(
                    f"--{key.replace('_', '-')}={to_cli_value(value)}"
                    for key, value in options.items()
                ),
            ]
        )
        return options["output"]

    return run_command


def test_chained_commands_read_previous_output(spark, run):
    clean_texts = [make_text(seed, 60) for seed in range(4)]
    leaked_text = make_text("leaked", 60)
    docs = make_documents_df(
        spark,
        make_documents(
            [*clean_texts, f"{clean_texts[0]} again", "too short", leaked_text]
        ),
    )
    benchmark = spark.createDataFrame([(1, leaked_text)], "item_id bigint, text string")
    weights = spark.createDataFrame([("web", 1)], "source string, weight int")
    output_dir = run("filter-quality", documents=docs)
    output_dir = run("deduplicate", documents=output_dir, percent=90)
    output_dir = run("decontaminate", documents=output_dir, benchmark=benchmark)
    output_dir = run("mix", documents=output_dir, weights=weights, share=2)
    sharded_df = spark.read.parquet(run("shard", documents=output_dir, shards=2))
    assert_same_rows(
        sharded_df.select("doc_id", "text"), list(enumerate(clean_texts)) * 2
    )
    assert_same_rows(sharded_df.groupBy("shard").count(), [(0, 4), (1, 4)])


def test_derives_records_filters_urls_and_rejects_existing_output(spark, run, tmp_path):
    archive = tmp_path / "crawl.warc"
    archive.write_bytes(make_response_record("page", b"<p>words"))
    derived_dir = run("derive", archives=archive)
    (conversion,) = read_archives(
        spark, f"{derived_dir}/record_type=conversion"
    ).collect()
    assert conversion.record.endswith(b"\r\n\r\nwords")

    pages = spark.createDataFrame(
        [("http://a.test/",), ("https://www.b.test/#x",)], "url string"
    )
    allowed_dir = run(
        "filter-urls", pages=pages, blocklist=spark.sql("SELECT 'b.test' AS url")
    )
    assert_same_rows(
        spark.read.parquet(allowed_dir).select("url"), [("http://a.test/",)]
    )

    files_before = sorted(Path(allowed_dir).iterdir())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("derive", archives=archive, output=allowed_dir)
    assert sorted(Path(allowed_dir).iterdir()) == files_before


def test_scans_secrets_redacts_pii_and_removes_repeated_passages(spark, run):
    passage = make_text("passage", 12)
    docs = make_documents_df(
        spark,
        make_documents([f"{passage} token=q7Zp4Lm9Xw2R", f"kim@mail.test {passage}"]),
    )
    secrets_df = spark.read.parquet(run("scan-secrets", documents=docs))
    assert_same_rows(
        secrets_df.select("doc_id", "kind", "status"), [(0, "assign", "live")]
    )

    training_df = spark.createDataFrame(list(map(labelled, range(40))), LABELLED_SCHEMA)
    redacted_dir = run(
        "redact", documents=docs, detector=run("train-detector", labelled=training_df)
    )
    deduplicated_df = spark.read.parquet(
        run("cut-repeats", documents=redacted_dir, min_bytes=40)
    )
    assert_same_rows(
        deduplicated_df.filter("doc_id = 1").select("text"), [("[EMAIL] ",)]
    )
