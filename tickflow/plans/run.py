"""Isolated output locations for a single query run."""

from datetime import timedelta

from pyspark.sql import SparkSession

from tickflow.functions.clock import DAY
from tickflow.sources.topics import FolderTopic
from tickflow.storage.store import Store
from tickflow.storage.workspace import Workspace


class RunContext(Workspace):
    """A new workspace with an empty store, an empty topic and an unused checkpoint location.

    Tables are partitioned by day by default because most queries load weeks of history at once.
    """

    def __init__(
        self, spark: SparkSession, run_name: str, partition_interval: timedelta = DAY
    ):
        super().__init__(spark, run_name)
        self.store = Store(spark, self.path("tables"), partition_interval)
        self.topic = FolderTopic(spark, self.path("topic"))
        self.checkpoint = self.path("checkpoint")
