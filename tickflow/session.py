"""Spark session configuration for the jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Keep streaming state on disk instead of the heap, and checkpoint only each batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each stream runs in its own session, so artifact isolation would make each recompile its code.
NO_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

# Let AQE coalesce cached plans. Otherwise they keep every shuffle partition and write small files.
CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# These settings affect only performance and output readability, never results.
DEFAULT_CONF = NO_ARTIFACT_ISOLATION_CONF | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = threading.RLock()


def build_session(
    app_name: str = "tickflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with library defaults, overridden by ``spark-submit`` and ``settings``."""
    overrides = dict(settings or {})
    # Settings from spark-submit are visible only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_CONF.items()
        if not submit_conf.contains(key)
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | overrides)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set, and unset them on exit."""
    with _conf_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
