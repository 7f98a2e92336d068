"""Helpers to start, await and stop streaming queries that write to multiple sinks."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.clock import SECOND, to_interval_string
from tickflow.schemas import create_empty_df
from tickflow.session import NO_ARTIFACT_ISOLATION_CONF, ROCKSDB_STATE_CONF, unless_set
from tickflow.storage import files
from tickflow.storage.workspace import cached

log = logging.getLogger(__name__)

# A processing-time interval, or AVAILABLE_NOW to process all available input and then stop.
Trigger = timedelta | None
AVAILABLE_NOW: Trigger = None
DEFAULT_TRIGGER = 30 * SECOND

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_SECONDS = 0.25

# On a mounted file system, Hadoop's default rename implementation spawns a process per file.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def start_stream(
    rows: DataFrame,
    deliver: Callable[[DataFrame, str], object],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    spread: bool = False,
    eager: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``deliver(prepare(batch), batch_name)`` for each non-empty batch.

    The prepared batch is cached, so the source is read once regardless of the number of sinks. The
    batch name is stable across replays and never collides with names from an earlier, lost
    checkpoint. An error in ``deliver`` stops the query, and the batch is replayed on restart.

    ``spread`` repartitions batches that have fewer partitions than cores. Use it when ``prepare``
    costs more than a shuffle. Any streaming state is stored in RocksDB.

    ``eager=False`` skips the initial count, saving a pass over the batch. ``deliver`` then also
    receives empty batches, and its first action populates the cache, so that action should not run
    concurrently with others.
    """
    spark = rows.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = (
            f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id:09d}"
        )
        start_time = time.monotonic()
        # Adaptive query execution is disabled in the query's own session. The union rebinds the
        # batch to the caller's session, where joins and writes adapt to its size and skew.
        rebound_batch = create_empty_df(spark, dict(batch.dtypes)).union(batch)
        parallelism = spark.sparkContext.defaultParallelism
        if spread and batch.rdd.getNumPartitions() < parallelism:
            rebound_batch = rebound_batch.repartition(parallelism)
        with cached(prepare(rebound_batch)) as prepared:
            row_count = prepared.count() if eager else None
            if row_count != 0:
                deliver(prepared, batch_name)
        elapsed_seconds = time.monotonic() - start_time
        outcome = f"{row_count} rows" if eager else "done"
        log.info(
            "%s: batch %d, %s in %.1f s", checkpoint, batch_id, outcome, elapsed_seconds
        )

    trigger_options = (
        {"availableNow": True}
        if trigger is AVAILABLE_NOW
        else {"processingTime": to_interval_string(trigger)}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    checkpoint_conf = (
        _MOUNTED_CHECKPOINT_CONF if files.is_mounted(spark, checkpoint) else {}
    )
    with unless_set(
        spark, NO_ARTIFACT_ISOLATION_CONF | ROCKSDB_STATE_CONF | checkpoint_conf
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def start_stages(
    trigger: Trigger, *stages: Callable[[], Sequence[StreamingQuery]]
) -> list[StreamingQuery]:
    """Start dependent jobs in order. With ``AVAILABLE_NOW``, each ends before the next starts."""
    queries: list[StreamingQuery] = []
    try:
        for start_stage in stages:
            queries += start_stage()
            if trigger is AVAILABLE_NOW:
                await_all(queries)
    except BaseException:
        stop_all(queries)
        raise
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        stop_all(queries)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop the queries. They can be resumed from their checkpoints."""
    for query in queries:
        query.stop()
