"""End-to-end CLI tests against a full deployment on the local filesystem."""

from functools import partial
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tickflow.cli.main import main
from tickflow.concurrency import run_concurrently
from tickflow.functions.clock import DAY
from tickflow.plans import candles_sql, live_sql, metadata_sql
from tickflow.plans.catalog import QUERIES
from tickflow.sources.datasets import get_dataset_path
from tickflow.storage.store import Store

_INPUTS = {
    "frames": "exchange_frames",
    "polls": "market_polls",
    "posts": "social_posts",
    "markets": "markets",
    "trades": "trades",
    "updates": "candle_updates",
}


class Deployment:
    """Run CLI commands with the options shared by all jobs in a deployment."""

    def __init__(self, spark, data_dir: str, base_dir: Path):
        self.data_dir, self.folder = data_dir, base_dir
        self.store = Store(spark, f"{base_dir}/store")
        self._shared = {
            name: get_dataset_path(data_dir, dataset)
            for name, dataset in _INPUTS.items()
        }
        self._shared |= {
            "source": f"{base_dir}/trades",
            "candle-topic": f"{base_dir}/candles",
        }
        self._shared |= {"data": data_dir, "store": self.store.root}

    def run(self, command: str, shared_options: str, *extra_args: str) -> int:
        shared_args = [
            f"--{name}={self._shared[name]}" for name in shared_options.split()
        ]
        return main([command, *shared_args, *extra_args])

    def catch_up(self, command: str, shared_options: str, *extra_args: str) -> None:
        checkpoint_arg = f"--checkpoint={self.folder}/checkpoints/{command}"
        assert (
            self.run(
                command,
                shared_options,
                checkpoint_arg,
                "--trigger=backlog",
                *extra_args,
            )
            == 0
        )


@pytest.fixture
def fresh(spark, data_root, tmp_path) -> Deployment:
    return Deployment(spark, str(data_root / "sf0.001"), tmp_path)


@pytest.fixture(scope="module")
def streamed(spark, data_root, tmp_path_factory) -> Deployment:
    """Return a deployment whose streaming jobs have all processed their backlog, most concurrently."""
    base_dir = tmp_path_factory.mktemp("deployment")
    deployment = Deployment(spark, str(data_root / "sf0.001"), base_dir)
    deployment.catch_up("ingest-trades", "frames store", f"--publish={base_dir}/trades")
    deployment.catch_up(
        "build-candles", "source store", f"--publish={base_dir}/candles"
    )
    trade_commands = (
        "archive-trades close-bars slide-vwap track-indicators track-bursts monitor-lag"
    )
    concurrent_jobs = [
        *((command, "source store") for command in trade_commands.split()),
        (
            "run-frame-chain",
            "frames",
            f"--publish={base_dir}/chain",
            f"--store={base_dir}/other",
        ),
        (
            "run-alert-chain",
            "source",
            f"--publish={base_dir}/linked",
            f"--store={base_dir}/alerting",
        ),
        ("keep-snapshot", "candle-topic", f"--store={base_dir}/other"),
        ("ingest-metadata", "polls markets store", f"--publish={base_dir}/metadata"),
        ("ingest-posts", "posts markets", f"--publish={base_dir}/posts"),
        ("push-live-feed", "candle-topic store", f"--publish={base_dir}/feed"),
        ("detect-anomalies", "candle-topic store", "--threshold=1"),
        ("monitor-outages", "candle-topic store"),
        ("count-mentions", "posts markets store"),
        ("track-post-reactions", "posts source markets store"),
    ]
    run_concurrently(
        spark,
        *(partial(deployment.catch_up, *job_args) for job_args in concurrent_jobs),
    )
    return deployment


def test_streaming_jobs_populate_output_tables(spark, streamed):
    store = streamed.store
    other_store = Store(spark, f"{streamed.folder}/other")
    tables = [
        store.raw_trades,
        store.metadata,
        store.snapshot,
        store.feed_snapshot,
        store.turnover,
    ]
    tables += [store.closed_rollup, store.sliding_vwap, store.indicators, store.bursts]
    tables += [store.topic_lag, store.anomalies, store.mention_counts, store.live_spans]
    tables += [other_store.rollup, other_store.snapshot]
    tables += [Store(spark, f"{streamed.folder}/alerting").volume_history]
    assert [table.path for table in tables if table.read().isEmpty()] == []


def test_refreshed_rollup_matches_bars_from_frames(streamed):
    streamed.run(
        "refresh-rollup", "store", "--now=2025-03-11T00:00", "--start-offset=2880"
    )
    assert_matches_sql(
        streamed.store.rollup.read(), streamed.data_dir, live_sql.BARS_FROM_FRAMES
    )


def test_daily_jobs_run_on_streaming_output_tables(streamed):
    store = streamed.store
    assert store.raw_trades.manifest().number == 1
    for command in ("compact", "send-alerts", "refit-baselines"):
        assert streamed.run(command, "store") == 0
    assert (
        store.raw_trades.manifest().number == 2
        and store.raw_trades.compact(2**62) == []
    )
    assert not store.alerts.read().isEmpty() and not store.baselines.read().isEmpty()


def test_check_quality_fails_on_dirty_data(streamed):
    assert streamed.run("check-quality", "trades updates store") == 1


def test_expired_partitions_are_dropped_and_listed_as_unused(streamed, capsys):
    table = streamed.store.raw_trades
    streamed.run("expire", "store", "--now=2025-03-18T00:00", "--keep-candles=365")
    assert table.read().isEmpty() and not streamed.store.candles.read().isEmpty()
    streamed.run("list-unused", "store")
    assert capsys.readouterr().out == ""

    streamed.run("list-unused", "store", "--now=9999-01-01T00:00")
    unused_dirs = set(capsys.readouterr().out.split())
    expired_dirs = set(map(str, Path(table.path).glob("day=2025-03-10/*")))
    assert expired_dirs and expired_dirs <= unused_dirs
    assert not unused_dirs & streamed.store.candles.manifest().folders()


def test_sql_command_queries_store(spark, streamed, tmp_path):
    statement = "--statement=SELECT * FROM trade_indicators WHERE volume > 1"
    streamed.run("sql", "store", statement, f"--output={tmp_path}/result")
    expected_df = streamed.store.candles.read().filter("volume > 1")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected_df)


def test_backfill_supports_daily_partitions(spark, fresh):
    fresh.run("backfill", "trades store", "--delivery=archive", "--partition-by=day")
    table = Store(spark, fresh.store.root, DAY).candles
    candles_df = table.read_periods(table.stored_periods())
    assert_matches_sql(candles_df, fresh.data_dir, candles_sql.MINUTE_CANDLES)


def test_retrain_saves_model_and_scored_rows(fresh):
    model_dir = fresh.folder / "regimes"
    fresh.run(
        "retrain", "data", "--model=cluster_trading_regimes", f"--model-dir={model_dir}"
    )
    assert {path.name for path in model_dir.iterdir()} == {"model", "scored"}


def test_lists_and_runs_catalog_queries(spark, fresh, capsys):
    fresh.run("list-queries", "")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    output_path = f"{fresh.folder}/result"
    fresh.run("query", "data", "--name=latest_metadata", f"--output={output_path}")
    assert_matches_sql(
        spark.read.parquet(output_path), fresh.data_dir, metadata_sql.BANDED_RECORDS
    )


def test_rejects_invalid_option_before_running(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "build-candles",
                "--source=a",
                "--store=b",
                "--checkpoint=c",
                "--trigger=soon",
            ]
        )
    assert "invalid trigger value" in capsys.readouterr().err
