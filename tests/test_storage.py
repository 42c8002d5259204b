"""Tests for Parquet tables, plain Parquet publishing, exports and the shared directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from millwatch.functions.times import MINUTE, shift_time
from millwatch.schemas import SCRAP
from millwatch.session import new_temp_path, get_shared_dir
from millwatch.sources import parquet_table
from millwatch.sources.database import Database
from millwatch.sources.folders import Folder
from millwatch.sources.parquet_table import ParquetTable
from millwatch.sources.publication import publish_plain_parquet
from tests.building import at, make_df
from tests.comparing import records


@pytest.fixture
def events(spark):
    """Return a factory that builds scrap events from ``{id: units}``. The date advances one day every 10 IDs."""

    def build(units_by_id):
        rows = [
            {"id": n, "timestamp": at(86400 * (n // 10)), "scrap_units": value}
            for n, value in units_by_id.items()
        ]
        return make_df(spark, SCRAP, rows).select("id", "timestamp", "scrap_units")

    return build


@pytest.fixture
def table(warehouse):
    return warehouse.table("events", ["id"], dated_by="timestamp")


def collect_scrap_units(df):
    return sorted((row["id"], row["scrap_units"]) for row in records(df))


def test_upsert_replaces_by_key_and_table_is_readable_by_path(spark, table, events):
    table.upsert(events({1: 1, 2: 2, 11: 3}))
    snapshot = table.read()
    reader = ParquetTable(spark, table.path)
    table.upsert(events({2: None, 3: 4}))
    assert collect_scrap_units(reader.read()) == [(1, 1), (2, None), (3, 4), (11, 3)]
    assert collect_scrap_units(reader.read({"2025-04-02"})) == [(11, 3)]
    assert collect_scrap_units(reader.read({"1999-01-01"})) == []
    assert collect_scrap_units(snapshot) == [(1, 1), (2, 2), (11, 3)]


def test_append_ignores_replayed_batch_and_rejects_older_batch(warehouse, events):
    for batch_id in (0, 1, 1):
        warehouse.table("log").append(events({batch_id: 7}), batch_id)
    assert collect_scrap_units(warehouse.read("log")) == [(0, 7), (1, 7)]
    with pytest.raises(RuntimeError, match="checkpoint"):
        warehouse.table("log").append(events({5: 5}), 0)


def test_failed_write_is_not_committed_and_can_be_retried(table, events):
    table.replace(events({1: 1}))
    with pytest.raises(Exception, match="lost an executor"):
        table.replace(
            events({2: 2}).withColumn(
                "scrap_units", raise_error("lost an executor").cast("int")
            )
        )
    assert collect_scrap_units(table.read()) == [(1, 1)]
    table.replace(events({2: 2}))
    assert collect_scrap_units(table.read()) == [(2, 2)]


def test_replace_days_preserves_other_partitions(table, events):
    table.replace(events({1: 1, 11: 2, 12: 3}))
    table.replace_days(events({13: 4}))
    assert collect_scrap_units(table.read()) == [(1, 1), (13, 4)]
    table.replace_days(events({}), ["2025-04-01"])
    assert collect_scrap_units(table.read()) == [(13, 4)]


def test_compaction_preserves_rows_batch_progress_and_old_files(
    table, events, monkeypatch
):
    monkeypatch.setattr(parquet_table, "VERSIONS_PER_MERGE", 3)
    for batch_id, changes in enumerate([{1: 1, 11: 1}, {1: 2, 2: 2}, {2: 3}]):
        table.upsert(events(changes), batch_id)
    active_dirs = {
        Path(file.removeprefix("file://")).parent for file in table.read().inputFiles()
    }
    unused_dirs = set(map(Path, table.unused_folders()))
    assert collect_scrap_units(table.read()) == [(1, 2), (2, 3), (11, 1)]
    assert table.has_batch(2) and collect_scrap_units(table.read_last_batch()) == [
        (2, 3)
    ]
    assert len(active_dirs) == len(unused_dirs) == 2 and not active_dirs & unused_dirs
    assert all(path.is_dir() for path in unused_dirs)


@pytest.mark.parametrize("key", [(), ["id"]], ids=["appended", "upserted"])
def test_compaction_limits_version_count_and_reuses_compacted_versions(
    spark, warehouse, events, monkeypatch, key
):
    monkeypatch.setattr(parquet_table, "VERSIONS_PER_MERGE", 3)
    table = warehouse.table("events", key, dated_by="timestamp")
    versions = []
    for batch_id in range(13):
        (table.upsert if key else table.append)(
            events({batch_id % 5: batch_id}), batch_id
        )
        versions.append(
            {Path(file).parents[1].name for file in table.read().inputFiles()}
        )
    assert list(map(len, versions)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert versions[8] < versions[12]
    visible_batch_ids = range(8, 13) if key else range(13)
    assert collect_scrap_units(ParquetTable(spark, table.path).read()) == sorted(
        (batch_id % 5, batch_id) for batch_id in visible_batch_ids
    )


@pytest.mark.parametrize("hours_apart", [1, 2], ids=["one_stretch", "many_stretches"])
def test_read_around_covers_requested_ranges_and_skips_distant_rows(
    spark, table, hours_apart
):
    table.replace(
        make_df(
            spark,
            SCRAP,
            [{"id": n, "timestamp": at(minutes=30 * n)} for n in range(200)],
        )
    )
    range_ends = range(10, 170, 2 * hours_apart)
    lookup_df = make_df(
        spark, SCRAP, [{"timestamp": at(minutes=30 * n)} for n in range_ends]
    )
    result = table.read_around(
        lookup_df, shift_time("timestamp", -30 * MINUTE), "timestamp"
    )
    assert (
        {n - offset for n in range_ends for offset in (0, 1)}
        <= {row["id"] for row in records(result)}
        <= set(range(8, 170))
    )
    assert table.read_around(lookup_df.limit(0), "timestamp").isEmpty()


def test_read_around_pushes_down_filters_on_updated_partition(
    warehouse, events, capsys
):
    table = warehouse.table("events", ["id", "timestamp"], dated_by="timestamp")
    table.upsert(events({1: 1, 11: 1}))
    table.upsert(events({1: 2}))
    result = table.read_around(events({2: 0}), "timestamp")
    result.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThan\(timestamp",
        capsys.readouterr().out,
    )
    assert all("2025-04-01" in file for file in result.inputFiles())
    assert collect_scrap_units(result) == [(1, 2)]


def test_rejects_invalid_table_operations(warehouse, table, events):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(events({1: 1}))
    files = set(Path(table.path).rglob("*"))
    for write in (table.upsert, table.replace, table.replace_days):
        with pytest.raises(ValueError, match="do not fit"):
            write(events({1: 1}).drop("scrap_units"))
    assert set(Path(table.path).rglob("*")) == files
    with pytest.raises(ValueError, match="use upsert"):
        table.append(events({1: 1}))
    with pytest.raises(ValueError, match="has the key"):
        warehouse.table("events", ["scrap_units"])


def test_publish_writes_current_rows_once_and_rewrites_only_changed_partitions(
    spark, warehouse, table, events
):
    def publish_and_get_inodes():
        output_dir = publish_plain_parquet(table, warehouse, "events")
        pyarrow_rows = sorted(
            (row["id"], row["scrap_units"])
            for row in pq.read_table(output_dir).to_pylist()
        )
        assert (
            pyarrow_rows
            == collect_scrap_units(spark.read.parquet(output_dir))
            == collect_scrap_units(table.read())
        )
        return {
            file.parent.name[-2:]: file.stat().st_ino
            for file in Path(output_dir).rglob("*.parquet")
        }

    table.upsert(events({1: 1, 2: 2, 11: 3, 21: 4}))
    inodes_before = publish_and_get_inodes()
    table.upsert(events({2: 5, 3: 6}))
    table.replace_days(events({}), ["2025-04-03"])
    inodes_after = publish_and_get_inodes()
    assert [
        day for day in inodes_before if inodes_before[day] == inodes_after[day]
    ] == ["02"]
    assert publish_and_get_inodes() == inodes_after


def test_interrupted_publish_completes_on_retry(
    spark, warehouse, table, events, monkeypatch
):
    table.upsert(events({1: 1, 11: 1}))
    publish_plain_parquet(table, warehouse, "events")
    table.upsert(events({1: 2, 11: 2}))
    put_in_place = Folder.put_in_place
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder, "put_in_place", lambda *args: put_in_place(*args) or 1 / 0
        )
        publish_plain_parquet(table, warehouse, "events")
    assert collect_scrap_units(
        spark.read.parquet(publish_plain_parquet(table, warehouse, "events"))
    ) == [(1, 2), (11, 2)]


def test_latest_export_ignores_incomplete_exports(warehouse):
    def fail_during_write(path):
        Path(path).mkdir(parents=True)
        raise OSError("disk gone")

    first_export = warehouse.export("model", lambda path: None)
    with pytest.raises(OSError):
        warehouse.export("model", fail_during_write)
    assert warehouse.latest_export("model") == first_export
    assert (
        warehouse.export("model", lambda path: None)
        == warehouse.latest_export("model")
        != first_export
    )


def test_temp_storage_must_be_shared_on_a_cluster(spark):
    assert new_temp_path(spark).startswith(spark.sparkContext.getCheckpointDir())
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    with pytest.raises(RuntimeError, match="in-memory"):
        Database.in_memory(cluster_session)
