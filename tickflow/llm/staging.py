"""Stage intermediate tables in shared storage so that jobs can recover from executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import unless_set
from tickflow.storage.workspace import Workspace

_WRITE_SETTINGS = {
    # Upstream shuffle files are never read again once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers hold several copies of each text batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


class ScratchTables:
    """Temporary tables that are deleted when dropped or when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._workspace = Workspace(spark, purpose)
        self._names = map(str, count())
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._workspace.remove(self._workspace.root)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary table and return a DataFrame that reads from it."""
        name = next(self._names)
        with unless_set(df.sparkSession, _WRITE_SETTINGS):
            table = self._workspace.write(df, name)
        self._tables[table] = name
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``write``."""
        for table in tables:
            self._workspace.remove(self._workspace.path(self._tables.pop(table)))


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a table that is not cleaned up, since it backs the caller's result."""
    return ScratchTables(df.sparkSession, purpose).write(df)
