"""Publish stored tables as plain Parquet directories in which external tools see each current row exactly once.

File names within a date partition are stable, and each file is replaced atomically::

    machine_metrics_5min.parquet/event_date=2025-04-01/part-00000.parquet

Paths are never deleted, so a reader's file listing stays valid: obsolete files are replaced with empty ones.
A partition with multiple files is consistent again only once all of them have been replaced.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from millwatch.schemas import EVENT_DATE, PARTIALS
from millwatch.sources.folders import Folder
from millwatch.sources.parquet_table import ParquetTable
from millwatch.sources.warehouse import Warehouse

_LAYOUT = "_layout.json"


def publish_plain_parquet(
    table: ParquetTable, place: Warehouse, name: str, without: Sequence[str] = ()
) -> str:
    """Sync a date-partitioned table to ``<name>.parquet`` in the warehouse ``place`` and return the output path.

    Columns in ``without`` are dropped. Only partitions changed since the last completed publication are written,
    so an interrupted publication is redone on the next run.
    """
    export_name = f"_publications/{name}"
    last_export = place.latest_export(export_name)
    published = (
        json.loads(Folder(place.spark, last_export).read_text(_LAYOUT))
        if last_export
        else {}
    )
    place.export(
        export_name,
        partial(
            _replace_changed_partitions,
            table,
            place,
            f"{name}.parquet",
            published,
            without,
        ),
    )
    return place.path(f"{name}.parquet")


def _replace_changed_partitions(
    table: ParquetTable,
    place: Warehouse,
    plain: str,
    published: dict,
    without: Sequence[str],
    draft_path: str,
) -> None:
    folder, staging_dir, layout = (
        Folder(place.spark, place.root),
        draft_path.removeprefix(f"{place.root}/"),
        table.layout(),
    )
    prefix = f"{EVENT_DATE}="
    existing_days = {
        name.removeprefix(prefix)
        for name in folder.names(plain)
        if name.startswith(prefix)
    }
    layout = dict.fromkeys(existing_days, []) | layout
    changed_days = {
        day
        for day in layout
        if day not in existing_days or layout[day] != published.get(day)
    }

    changed_df = table.read(changed_days, with_date=True).drop(PARTIALS, *without)
    sorted_df = changed_df.hint("rebalance", EVENT_DATE).sortWithinPartitions(
        EVENT_DATE, table.dated_by
    )
    sorted_df.write.partitionBy(EVENT_DATE).parquet(draft_path)
    Folder(place.spark, place.path(plain)).create()
    for partition in (prefix + day for day in sorted(changed_days)):
        staged_files = [
            f"{staging_dir}/{partition}/{file}"
            for file in folder.parquet_files(f"{staging_dir}/{partition}")
        ]
        for index in range(
            len(staged_files), len(folder.parquet_files(f"{plain}/{partition}"))
        ):
            placeholder_dir = f"{staging_dir}/{partition}/blank-{index}"
            changed_df.drop(EVENT_DATE).limit(0).write.parquet(
                place.path(placeholder_dir)
            )
            staged_files += [
                f"{placeholder_dir}/{file}"
                for file in folder.parquet_files(placeholder_dir)
            ]
        for index, file in enumerate(staged_files):
            folder.put_in_place(file, f"{plain}/{partition}/part-{index:05d}.parquet")
    folder.create_text(f"{staging_dir}/{_LAYOUT}", json.dumps(layout))
