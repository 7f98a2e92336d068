"""Compare the built-in queries with their reference SQL on sample, edge-case and empty datasets."""

from functools import partial
from random import Random

import pytest
from tests.comparison import assert_matches_sql
from tickflow.concurrency import run_concurrently
from tickflow.plans import ingestion, ingestion_sql


@pytest.fixture
def check(spark, sample_dir, odd_dir, empty_dir):
    def check_dataset(
        query, sql: str, ignored_cols: tuple[str, ...], data_dir: str
    ) -> None:
        assert_matches_sql(query(spark, data_dir).drop(*ignored_cols), data_dir, sql)

    def check_all_datasets(query, sql: str, *ignored_cols: str) -> None:
        data_dirs = (sample_dir, odd_dir, empty_dir)
        run_concurrently(
            spark,
            *(
                partial(check_dataset, query, sql, ignored_cols, path)
                for path in data_dirs
            )
        )

    return check_all_datasets


def test_stored_trades_match_sql_ignoring_ingested_at(check):
    check(ingestion.store_raw_trades, ingestion_sql.STORED_TRADES, "ingested_at")
