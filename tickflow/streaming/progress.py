"""Logging of streaming query lifecycle events and late rows dropped by a watermark."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs the start and end of each query, and warns whenever a batch drops late rows."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count:
            log.warning(
                "stream %s dropped at least %d late rows in batch %d; a backfill restores them",
                progress.id,
                dropped_count,
                progress.batchId,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("stream %s %s", event.id, "failed" if event.exception else "ended")
