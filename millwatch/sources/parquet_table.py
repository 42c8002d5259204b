"""Plain Parquet result tables that support safe reruns, restarts and upserts.

Every write is an ordinary ``df.write.parquet`` into a new directory, followed by a small JSON commit file
that lists the active directories::

    machine_metrics_5min/
        table_version=0000000007-0-3f9c2ab1/event_date=2025-04-01/part-....parquet
        _commits/0000000007.json

A job that fails mid-write leaves an uncommitted directory, which readers never see. Nothing is
overwritten or deleted; ``unused_folders`` lists what a retention job may expire. A table supports one writer
at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, timestamp_micros
from pyspark.sql.types import StructType

from millwatch.functions.columns import ColumnOrName
from millwatch.functions.times import period_starts_between, utc_day, within_periods
from millwatch.operators.selection import latest_per_key
from millwatch.schemas import EVENT_DATE
from millwatch.session import empty_dataframe
from millwatch.sources.folders import Folder
from millwatch.vocabulary import METRICS_WINDOW

# A stream writes one small version per micro-batch. Once a partition has this many versions at one level, they are
# compacted into one at the next level. Reads stay cheap, and a row is rewritten only three times in a day of batches.
VERSIONS_PER_MERGE = 10

_COMMITS = "_commits"
_VERSION = "table_version"
_UNDATED = ""


# Maps each date partition to the versions that hold its rows, oldest first.
Layout = dict[str, list[str]]

# Callbacks invoked with the table's URI after each commit made by this process.
commit_listeners: list[Callable[[str], None]] = []


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot, including the ID and layout of the last micro-batch written."""

    number: int
    schema: dict
    key: list[str]
    dated_by: str | None
    layout: Layout
    last_batch: int | None
    last_batch_layout: Layout


class ParquetTable:
    """A table with an optional unique ``key``, partitioned by day on the timestamp column ``dated_by``.

    Both are recorded by the first write, so opening an existing table requires only its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._known: Commit | None = None
        commit = self._latest()
        self.key = list(key or (commit.key if commit else ()))
        self.dated_by = dated_by or (commit.dated_by if commit else None)
        if commit and (commit.key, commit.dated_by) != (self.key, self.dated_by):
            raise ValueError(
                f"{path} has the key {commit.key} and is dated by {commit.dated_by}"
            )

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return self._latest() is not None

    def layout(self) -> Layout:
        """Return the versions of each date partition. They change whenever the partition's rows do."""
        commit = self._latest()
        return commit.layout if commit else {}

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a failure."""
        commit = self._latest()
        if batch_id is None or commit is None or commit.last_batch is None:
            return False
        if batch_id < commit.last_batch:
            raise RuntimeError(
                f"{self.path} holds batch {commit.last_batch}, but the stream is at batch {batch_id}: "
                "its checkpoint was lost or belongs to another table"
            )
        return batch_id == commit.last_batch

    def read(
        self, days: Collection[str] | None = None, with_date: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally restricted to ``days``.

        ``with_date`` keeps the ``event_date`` column so that downstream filters can prune partitions.
        """
        df = self._current(
            {
                day: versions
                for day, versions in self._stored().layout.items()
                if days is None or day in days
            }
        )
        return df if with_date else df.drop(EVENT_DATE)

    def read_around(
        self, df: DataFrame, start: ColumnOrName, end: ColumnOrName | None = None
    ) -> DataFrame:
        """Read a superset of the rows timestamped at ``start``, or from ``start`` to ``end``, for any row of ``df``.

        Collects the overlapping five-minute periods (at most 288 per stored day) and skips the files of all others.
        """
        periods = period_starts_between(
            start, start if end is None else end, METRICS_WINDOW
        )
        day_by_period = dict(
            df.select(explode(periods).alias("period"))
            .distinct()
            .withColumn("day", utc_day(timestamp_micros("period")).cast("string"))
            .filter(col("day").isin(list(self._stored().layout)))
            .collect()
        )
        return self.read(set(day_by_period.values())).filter(
            within_periods(self.dated_by, day_by_period.keys(), METRICS_WINDOW)
        )

    def read_last_batch(self) -> DataFrame:
        """Read the rows written by the latest micro-batch, for propagation to downstream tables."""
        return self._scan(self._stored().last_batch_layout).drop(_VERSION, EVENT_DATE)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to a table without a key. Writing the same ``batch_id`` again is a no-op."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        self._add(df, batch_id)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key.

        Only ``df`` is written. A key must not move between date partitions. Repeating a ``batch_id`` is a no-op.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append")
        self._add(df, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``. As with any write, its schema must match the table's."""
        self._store(df, batch_id, lambda existing, written: written)

    def replace_days(self, df: DataFrame, days: Collection[str] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and clear the rest of ``days``. Others are unchanged."""
        self._store(
            df,
            None,
            lambda existing, written: {
                day: existing[day] for day in existing.keys() - days
            }
            | written,
        )

    def compact(self) -> None:
        """Compact each date partition that has multiple versions into a single version."""
        if fragmented := {
            day: versions
            for day, versions in self._stored().layout.items()
            if len(versions) > 1
        }:
            self._merge(fragmented)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned directories. Expire them only once no running query reads them."""
        commit = self._stored()
        referenced = {
            *_subfolders(commit.layout),
            *_subfolders(commit.last_batch_layout),
        }
        all_versions = _partition_values(_VERSION, self._folder.names())
        finished_versions = [
            version
            for version in all_versions
            if int(version.split("-")[0]) <= commit.number
        ]
        candidates = [
            _subfolder(version, day)
            for version in finished_versions
            for day in self._days_in(version)
        ]
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def _add(self, df: DataFrame, batch_id: int | None) -> None:
        def append_versions(existing: Layout, written: Layout) -> Layout:
            return {
                day: existing.get(day, []) + written.get(day, [])
                for day in existing | written
            }

        self._store(df, batch_id, append_versions)
        while to_compact := _select_versions_to_compact(self._stored().layout):
            self._merge(to_compact)

    def _merge(self, to_compact: Layout) -> None:
        """Compact the given versions into one. They must be the latest versions of their partitions."""

        def replace_versions(existing: Layout, written: Layout) -> Layout:
            return existing | {
                day: existing[day][: -len(to_compact[day])] + written[day]
                for day in to_compact
            }

        level = 1 + max(
            _compaction_level(version)
            for versions in to_compact.values()
            for version in versions
        )
        self._store(
            self._current(to_compact).drop(EVENT_DATE), None, replace_versions, level
        )

    def _check_fit(self, df: DataFrame) -> None:
        if self.exists():
            expected_dtypes = {
                (field.name, field.dataType.simpleString()) for field in self._schema()
            }
            if mismatch := expected_dtypes ^ set(df.dtypes):
                raise ValueError(f"the rows do not fit {self.path}: {sorted(mismatch)}")

    def _store(
        self,
        df: DataFrame,
        batch_id: int | None,
        update_layout: Callable[[Layout, Layout], Layout],
        level: int = 0,
    ) -> None:
        """Write and commit a new version. The commit fails if a concurrent writer commits first."""
        self._check_fit(df)
        if self.has_batch(batch_id):
            return
        previous = self._latest() or Commit(
            0, {}, self.key, self.dated_by, {}, None, {}
        )
        number = previous.number + 1
        written = self._write(
            df,
            f"{number:010d}-{level}-{uuid.uuid4().hex[:8]}",
            gather_days=batch_id is None,
        )
        commit = replace(
            previous,
            number=number,
            schema=df.schema.jsonValue(),
            layout=update_layout(previous.layout, written),
        )
        if batch_id is not None:
            commit = replace(commit, last_batch=batch_id, last_batch_layout=written)
        self._folder.create_text(_commit_file(number), json.dumps(asdict(commit)))
        self._known = commit
        for listener in list(commit_listeners):
            listener(self._folder.uri)

    def _write(self, df: DataFrame, version: str, gather_days: bool) -> Layout:
        """Write a version. ``gather_days`` adds a shuffle by date to avoid one small file per task per day."""
        writer = df.write
        if self.dated_by:
            dated_df = df.withColumn(EVENT_DATE, utc_day(self.dated_by))
            if gather_days:
                dated_df = dated_df.hint("rebalance", EVENT_DATE)
            writer = dated_df.sortWithinPartitions(
                EVENT_DATE, self.dated_by
            ).write.partitionBy(EVENT_DATE)
        writer.parquet(f"{self.path}/{_subfolder(version)}")
        return {day: [version] for day in self._days_in(version)}

    def _days_in(self, version: str) -> list[str]:
        return (
            _partition_values(EVENT_DATE, self._folder.names(_subfolder(version)))
            if self.dated_by
            else [_UNDATED]
        )

    def _current(self, layout: Layout) -> DataFrame:
        """Return the latest row per key. Only partitions with multiple versions need a shuffle to deduplicate."""
        to_deduplicate = {
            day: versions
            for day, versions in layout.items()
            if self.key and len(versions) > 1
        }
        df = self._scan(
            {
                day: versions
                for day, versions in layout.items()
                if day not in to_deduplicate
            }
        )
        if to_deduplicate:
            key = [EVENT_DATE, *self.key] if self.dated_by else self.key
            df = df.unionByName(
                latest_per_key(self._scan(to_deduplicate), key, [_VERSION])
            )
        return df.drop(_VERSION)

    def _scan(self, layout: Layout) -> DataFrame:
        schema = self._schema().add(_VERSION, "string")
        if self.dated_by:
            schema = schema.add(EVENT_DATE, "date")
        paths = [f"{self.path}/{folder}" for folder in _subfolders(layout)]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self._stored().schema)

    def _stored(self) -> Commit:
        if commit := self._latest():
            return commit
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    def _latest(self) -> Commit | None:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""

        def is_unused(number: int) -> bool:
            return not self._folder.has(_commit_file(number))

        cached_number = self._known.number if self._known else 0
        step = 1
        while not is_unused(cached_number + step):
            step *= 2
        if step > 1:
            latest_number = cached_number + bisect_left(
                range(cached_number + 1, cached_number + step), True, key=is_unused
            )
            self._known = Commit(
                **json.loads(self._folder.read_text(_commit_file(latest_number)))
            )
        return self._known


def _compaction_level(version: str) -> int:
    """Return how many times a version's rows have been compacted."""
    return int(version.split("-")[1])


def _select_versions_to_compact(layout: Layout) -> Layout:
    candidates = {
        day: versions[-VERSIONS_PER_MERGE:]
        for day, versions in layout.items()
        if len(versions) >= VERSIONS_PER_MERGE
    }
    return {
        day: versions
        for day, versions in candidates.items()
        if len(set(map(_compaction_level, versions))) == 1
    }


def _commit_file(number: int) -> str:
    return f"{_COMMITS}/{number:010d}.json"


def _subfolder(version: str, day: str = _UNDATED) -> str:
    return f"{_VERSION}={version}" + (f"/{EVENT_DATE}={day}" if day else "")


def _subfolders(layout: Layout) -> list[str]:
    return [
        _subfolder(version, day)
        for day, versions in layout.items()
        for version in versions
    ]


def _partition_values(column: str, folder_names: list[str]) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in folder_names
        if name.startswith(f"{column}=")
    ]
