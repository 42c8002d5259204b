"""The reporting schema: four stored tables and six views, registered as temp views and kept up to date.

A Spark view is pinned to the files it was defined on. Each query therefore sees a consistent snapshot, but views must
be re-registered after a commit. This is automatic for commits by this process; ``refresh`` picks up external ones.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators.views import VIEWS
from millwatch.schemas import STORED_TABLES, Schema
from millwatch.sources.folders import Folder
from millwatch.sources.parquet_table import Layout, ParquetTable, commit_listeners
from millwatch.sources.tables import read_table_or_empty

VIEW_NAMES = [view.__name__ for view in VIEWS]

_log = logging.getLogger(__name__)


class ReportingSchema:
    """Registers temp views over ``data_dir``, replacing the session's existing ones. Missing tables read as empty."""

    _of_session: dict[SparkSession, ReportingSchema] = {}

    def __init__(
        self, spark: SparkSession, data_dir: str, as_of: datetime | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._as_of = as_of
        self._tables = {
            schema: ParquetTable(spark, f"{data_dir}/{schema.name}")
            for schema in STORED_TABLES
        }
        self._uris = {Folder(spark, table.path).uri for table in self._tables.values()}
        self._layouts: dict[Schema, Layout] = {}
        self._rows: dict[Schema, DataFrame] = {}
        self._lock = threading.Lock()
        if previous := self._of_session.get(spark):
            previous.close()
        self._of_session[spark] = self
        commit_listeners.append(self._after_commit)
        self.refresh()

    def refresh(self) -> None:
        """Re-register each changed table and its dependent views at the latest commit."""
        with self._lock:
            layouts = {schema: table.layout() for schema, table in self._tables.items()}
            changed = {
                schema
                for schema in layouts
                if layouts[schema] != self._layouts.get(schema)
            }
            for schema in changed:
                self._rows[schema] = read_table_or_empty(
                    self._spark, self._data_dir, schema
                )
                self._rows[schema].createOrReplaceTempView(schema.name)
            for view, schemas in VIEWS.items():
                if changed.intersection(schemas):
                    view(
                        *map(self._rows.get, schemas), self._as_of
                    ).createOrReplaceTempView(view.__name__)
            self._layouts = layouts

    @contextmanager
    def following(
        self, poll_interval: timedelta = timedelta(seconds=5)
    ) -> Iterator[None]:
        """Refresh periodically in a background thread, for sessions serving tables written by another process."""
        stop_event = threading.Event()

        def poll() -> None:
            while not stop_event.wait(poll_interval.total_seconds()):
                self._try_to_refresh()

        thread = threading.Thread(target=poll, name="reporting-schema")
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()

    def close(self) -> None:
        """Stop listening for commits. The temp views remain registered."""
        if self._of_session.get(self._spark) is self:
            del self._of_session[self._spark]
            commit_listeners.remove(self._after_commit)

    def _after_commit(self, table_uri: str) -> None:
        if table_uri in self._uris:
            self._try_to_refresh()

    def _try_to_refresh(self) -> None:
        """Refresh, logging errors so they do not stop the writer. A failed refresh is retried on the next call."""
        try:
            self.refresh()
        except Exception:
            _log.exception("the reporting views over %s are stale", self._data_dir)
