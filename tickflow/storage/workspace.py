"""Private folders for a run, inside the shared folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickflow.storage import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local mode falls back to a temporary directory. On a cluster this raises
    an error instead, because that fallback would spread a table across the nodes' local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.match(r"local\b", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
    return sc.getCheckpointDir()


class Workspace:
    """A uniquely named scratch directory. The library only deletes paths within a workspace."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{get_shared_folder(spark)}/tickflow/{purpose}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.root}/{name}"

    def write(self, rows: DataFrame, name: str = "rows") -> DataFrame:
        """Write rows to a new Parquet directory and read them back.

        This truncates the lineage in a way that survives executor loss, and gives the planner
        accurate size statistics for choosing a join strategy.
        """
        rows.write.parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def claim(self, path: str) -> None:
        """Raise ``PermissionError`` unless ``path`` is the workspace root or is under it."""
        relative_path = f"{path}/".removeprefix(f"{self.root}/")
        if relative_path == f"{path}/" or ".." in relative_path.split("/"):
            raise PermissionError(f"{path} was not made by this run")

    def remove(self, path: str) -> None:
        """Recursively delete ``path`` after checking that it belongs to this workspace."""
        self.claim(path)
        fs, hadoop_path = files.get_fs_and_path(self.spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows in a new workspace, which is not deleted because the result reads from it."""
    return Workspace(rows.sparkSession, purpose).write(rows)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize rows in a temporary workspace that is deleted on exit."""
    workspace = Workspace(rows.sparkSession, purpose)
    try:
        yield workspace.write(rows)
    finally:
        workspace.remove(workspace.root)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows and unpersist them on exit. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
