"""Utilities for starting and monitoring streaming queries."""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwatch.functions.times import MINUTE
from millwatch.sources.folders import Folder
from millwatch.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to ``warehouse``, each with its own checkpoint.

    If ``live`` is set, queries run indefinitely. Otherwise they process the available input and terminate.
    """

    warehouse: Warehouse
    live: bool = False

    def start(
        self, name: str, writer: DataStreamWriter, every: timedelta = MINUTE
    ) -> StreamingQuery:
        """Start or resume a query. Raise ``RuntimeError`` if it has run before but its checkpoint is missing.

        Without the checkpoint, batch IDs would restart at 0 and the sinks would skip new batches as already committed.
        """
        spark = self.warehouse.spark
        checkpoint = self.warehouse.checkpoint(name)
        started_marker = Folder(spark, self.warehouse.path(f"_started/{name}"))
        if started_marker.exists() and not Folder(spark, checkpoint).has("metadata"):
            raise RuntimeError(
                f"the checkpoint {checkpoint} is gone; restore it, or start afresh with a new target"
            )
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if self.live
            else {"availableNow": True}
        )
        unique_name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
        query = (
            writer.queryName(unique_name)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
        started_marker.create()
        return query

    def stream_id(self, name: str) -> uuid.UUID:
        """Return the ID of a previously started query. The ID is stable for the lifetime of the checkpoint."""
        checkpoint = Folder(self.warehouse.spark, self.warehouse.checkpoint(name))
        return uuid.UUID(json.loads(checkpoint.read_text("metadata"))["id"])

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        every: timedelta = MINUTE,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``handler`` must be idempotent: the last batch is replayed after a failure."""

        def handle_and_log(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            handler(batch_df, batch_id)
            _log.info(
                "%s: stored batch %d in %.1f s",
                name,
                batch_id,
                time.monotonic() - start_time,
            )

        return self.start(
            name, df.writeStream.outputMode(mode).foreachBatch(handle_and_log), every
        )


def supervise(*queries: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error immediately.

    Setting ``stop`` shuts the queries down gracefully after their current micro-batches.
    """
    active_queries = list(queries)
    try:
        while active_queries and not (stop and stop.is_set()):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
        for query in active_queries:
            _await_current_batch(query)
            query.stop()
    finally:
        for query in active_queries:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress["timestamp"] if progress else None

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
