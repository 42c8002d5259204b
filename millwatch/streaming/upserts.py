"""Two strategies for upserting streaming aggregates into a table.

Spark's built-in streaming aggregation must either drop late rows or keep state for every window indefinitely.
``merge_batch`` avoids both by using the table as its state: each row stores its partial aggregates, and a
micro-batch updates only the affected rows, regardless of their age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.operators.rollup import Rollup
from millwatch.session import cached
from millwatch.sources.parquet_table import ParquetTable


def merge_batch(
    table: ParquetTable, rollup: Rollup, rows: DataFrame, batch: int
) -> None:
    """Idempotently merge a micro-batch's aggregates into a date-partitioned table, reading only affected time ranges."""
    if table.has_batch(batch):
        return
    if not table.exists():
        table.upsert(rollup.storable(rollup.partial(rows)), batch)
        return
    with cached(rollup.partial(rows)) as batch_agg_df:
        existing_df = table.read_around(batch_agg_df, table.dated_by).join(
            batch_agg_df, list(rollup.keys), "left_semi"
        )
        table.upsert(
            rollup.storable(
                rollup.merge(batch_agg_df.unionByName(rollup.reopen(existing_df)))
            ),
            batch,
        )


def store_updates(table: ParquetTable, rows: DataFrame, batch: int) -> None:
    """Upsert the changed rows that a streaming aggregation emits in update mode."""
    if table.has_batch(batch):
        # Spark only updates its state store when the batch is consumed, so consume it even if already committed.
        rows.write.format("noop").mode("append").save()
    else:
        table.upsert(rows, batch)
