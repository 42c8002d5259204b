"""Prefix scan for linear recurrences ``value -> scale * value + shift``, which Spark has no built-in function for."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

SCALE, SHIFT = "_scale", "_shift"


def apply_step(value: Column) -> Column:
    return col(SCALE) * value + col(SHIFT)


def compose_steps(
    steps: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Replace each row's affine step with the composition of its group's steps up to and including that row.

    Rows are streamed in Arrow batches, so a group never has to fit in memory.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_scale, carry_shift = 1.0, 0.0
        for batch in filter(len, batches):
            scale, shift, start_mask = (
                np.array(batch[name]) for name in (SCALE, SHIFT, "_starts")
            )
            if not start_mask[0]:
                scale[0], shift[0] = (
                    scale[0] * carry_scale,
                    scale[0] * carry_shift + shift[0],
                )
            index = np.arange(len(batch))
            offset_in_group = index - np.maximum.accumulate(
                np.where(start_mask, index, 0)
            )
            # Hillis-Steele scan: each pass doubles the number of steps composed into a row.
            for bit in range(int(offset_in_group.max()).bit_length()):
                target_idx = np.flatnonzero(offset_in_group >= 1 << bit)
                source_idx = target_idx - (1 << bit)
                shift[target_idx] += scale[target_idx] * shift[source_idx]
                scale[target_idx] *= scale[source_idx]
            carry_scale, carry_shift = scale[-1], shift[-1]
            passthrough = batch.drop_columns([SCALE, SHIFT, "_starts"])
            yield passthrough.append_column(SCALE, pa.array(scale)).append_column(
                SHIFT, pa.array(shift)
            )

    is_group_start = (
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) == 1
    )
    schema = steps.select(*steps.drop(SCALE, SHIFT).columns, SCALE, SHIFT).schema
    return (
        steps.withColumn("_starts", is_group_start)
        .sortWithinPartitions(*partition_by, *order_by)
        .mapInArrow(scan_batches, schema)
    )
