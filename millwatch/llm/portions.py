"""Apply Python functions to rows in bounded-size Arrow batches, regardless of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.llm.arrays import run_starts
from millwatch.session import configure_worker_imports

CHUNK_BYTES = 4 << 20
# For functions whose memory use is tens of times the size of their input text.
SMALL_CHUNK_BYTES = CHUNK_BYTES // 2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps each column name to a list, a numpy array or an Arrow array.
Columns = dict[str, object]
Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Columns]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_chunks(
    df: DataFrame, func: BatchFunction, ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``chunk_bytes`` of ``text`` if that column exists."""

    def iter_chunks(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[start:end]
                for start, end in _chunk_bounds(batch["text"], chunk_bytes)
            )

    return _map_batch_slices(
        df, iter_chunks if "text" in df.columns else iter, func, ddl
    )


def map_groups(
    df: DataFrame, key: str, func: BatchFunction, ddl: str, target_batch_rows: int = 1
) -> DataFrame:
    """Apply ``func`` to complete groups of rows that share a ``key``. The caller must bound the group size.

    Small groups are combined into batches of about ``target_batch_rows`` rows to amortise the per-call overhead.
    """

    def iter_group_batches(batches: Batches) -> Batches:
        carryover = []
        for batch in batches:
            pending = pa.concat_batches([*carryover, batch])
            group_starts = run_starts(pending[key].to_numpy())
            boundaries = group_starts[
                run_starts(group_starts // target_batch_rows)
            ].tolist()
            yield from (pending[start:end] for start, end in pairwise(boundaries))
            carryover = [pending[start:] for start in boundaries[-1:]]
        yield from carryover

    return _map_batch_slices(
        df.repartition(key).sortWithinPartitions(key), iter_group_batches, func, ddl
    )


def map_text_column(
    df: DataFrame, func: Callable[[pa.Array], list], ddl_type: str
) -> Column:
    """Return a column that applies ``func`` to the ``text`` column of ``df``. Other columns stay in the JVM."""
    [arrow_type] = arrow_schema(f"value {ddl_type}").types

    @arrow_udf(ddl_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:end] for start, end in _chunk_bounds(texts, SMALL_CHUNK_BYTES)
        )
        values = [value for chunk in chunks for value in func(chunk)]
        _release_memory()
        return pa.array(values, arrow_type)

    _configure_arrow_batch_size(df.sparkSession)
    return apply_in_chunks(coalesce("text", lit("")))


def _map_batch_slices(
    df: DataFrame,
    slice_batches: Callable[[Batches], Batches],
    func: BatchFunction,
    ddl: str,
) -> DataFrame:
    schema = arrow_schema(ddl)

    def process_batches(batches: Batches) -> Batches:
        for batch_slice in slice_batches(batches):
            yield from pa.table(func(batch_slice), schema).to_batches()
        _release_memory()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, ddl)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``CHUNK_BYTES`` unless already configured, as both the JVM and Python hold them off-heap."""
    configure_worker_imports(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
    return pairwise([*starts.tolist(), len(texts)])
