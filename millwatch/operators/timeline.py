"""Ordered scans per key that never put a large key into one task.

``Window.partitionBy("machine_id")`` sorts a machine's whole history in a single task. A ``Timeline``
gives the same answers, but first cuts large keys into consecutive slices that are scanned in parallel:

* The row at each cut is lent to the next slice, so every row sees its predecessor in one shuffle.
* Running figures are computed per slice and combined with the totals of the slices before. Those totals
  are one row per slice, at most ``2 * MAX_CUTS`` in all, and are broadcast.

Cuts are positions in the full sort order, so even a stuck clock that gives a billion readings the same
timestamp is split. Keys that fit into one slice, usually nearly all, get a plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from millwatch.functions.measures import Measure, build_agg_columns, count_measure
from millwatch.operators.recurrence import SCALE, SHIFT, apply_step, compose_steps
from millwatch.operators.skew import KEY, SplitPoints, find_split_points, key_struct

_SLICE = "_slice"
_KEY_IS_SPLIT = "_key_is_cut"
_IS_SLICE_END = "_ends_slice"


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` within each value of ``keys``. Build one with ``Timeline.of``."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_rows: int | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """``order`` must be unique within a key.

        ``rows`` is counted and, if large, sampled right away, so materialize it first if it is costly.
        """
        position = struct(*order)
        cuts = find_split_points(rows, keys, position)
        if cuts is not None:
            rows = _assign_slices(
                rows.withColumn(KEY, key_struct(keys)), cuts, position
            )
        return cls(rows, tuple(keys), tuple(order), cuts.slice_rows if cuts else None)

    @property
    def sliced(self) -> bool:
        return self.slice_rows is not None

    @property
    def rows(self) -> DataFrame:
        return (
            self._rows.drop(KEY, _SLICE, _KEY_IS_SPLIT, _IS_SLICE_END)
            if self.sliced
            else self._rows
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns computed from each row alone."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_previous(self, *names: str) -> Timeline:
        """Add ``previous_<name>``: the value in the row before, or null in a key's first row."""
        previous = {
            f"previous_{name}": lag(name).over(self._window()) for name in names
        }
        if not self.sliced:
            return self.with_columns(**previous)
        copies = when(col(_IS_SLICE_END), lit([0, 1])).otherwise(lit([0]))
        with_loans = self._rows.withColumn("_lent", explode(copies))
        scanned = with_loans.withColumn(_SLICE, col(_SLICE) + col("_lent")).withColumns(
            previous
        )
        return replace(self, _rows=scanned.filter(col("_lent") == 0).drop("_lent"))

    def with_running(self, **measures: Measure) -> Timeline:
        """Add each measure over the key's rows from the first through this one."""
        return self.with_measures(measures, {})

    def with_remaining(self, **measures: Measure) -> Timeline:
        """Add each measure over the key's rows from this one through the last."""
        return self.with_measures(measures, {}, backward=True)

    def with_overall(self, **measures: Measure) -> Timeline:
        """Add each measure over all the key's rows."""
        return self.with_measures({}, measures)

    def with_measures(
        self,
        running: Mapping[str, Measure],
        overall: Mapping[str, Measure],
        backward: bool = False,
    ) -> Timeline:
        """Add running and overall measures together, for one pass over the large keys instead of one each."""
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        so_far, whole = (
            self._window(backward).rowsBetween(first, end)
            for end in (Window.currentRow, last)
        )
        measures = {**running, **overall}
        local = self._rows.withColumns(
            {
                name: each.aggregate().over(so_far if name in running else whole)
                for name, each in measures.items()
            }
        )
        if not self.sliced:
            return replace(self, _rows=local)

        slices = Window.partitionBy(KEY).orderBy(
            desc(_SLICE) if backward else asc(_SLICE)
        )
        carries = [
            each.fold(name)
            .over(slices.rowsBetween(first, -1 if name in running else last))
            .alias(_carry_column_name(name))
            for name, each in measures.items()
        ]
        totals = (
            self._rows.filter(_KEY_IS_SPLIT)
            .groupBy(KEY, _SLICE)
            .agg(*build_agg_columns(measures))
        )
        combined = {
            name: each.combine(col(_carry_column_name(name)), col(name))
            for name, each in running.items()
        }
        combined |= {name: coalesce(_carry_column_name(name), name) for name in overall}
        joined = local.join(
            broadcast(totals.select(KEY, _SLICE, *carries)), [KEY, _SLICE], "left"
        )
        return replace(
            self,
            _rows=joined.withColumns(combined).drop(*map(_carry_column_name, measures)),
        )

    def trailing(self, size: int, **aggregates: Column) -> DataFrame:
        """The rows, with each aggregate over the up to ``size`` rows just before them.

        Large keys are numbered and regrouped into even blocks, each of which lends its tail to the next.
        """

        def over_rows_before(window: WindowSpec) -> dict[str, Column]:
            return {
                name: each.over(window.rowsBetween(-size, -1))
                for name, each in aggregates.items()
            }

        if not self.sliced:
            return self._rows.withColumns(over_rows_before(self._window()))
        block_rows = max(self.slice_rows, size)
        blocks = [floor((col("_number") + ahead) / block_rows) for ahead in (0, size)]
        return (
            self.with_running(_number=count_measure())
            .rows.select(
                "*", posexplode(array_distinct(array(*blocks))).alias("_lent", "_block")
            )
            .withColumns(
                over_rows_before(
                    Window.partitionBy(*self.keys, "_block").orderBy("_number")
                )
            )
            .filter(col("_lent") == 0)
            .drop("_number", "_lent", "_block")
        )

    def recurrence(
        self, name: str, scale: Column, shift: Column, initial: float
    ) -> DataFrame:
        """The keys and order of each row with ``name``: ``scale`` times its value one row earlier, plus ``shift``.

        Each slice is chained up on its own, and the slices' results are chained in turn to find the value
        that each slice starts from.
        """
        slicing = [KEY, _SLICE, _KEY_IS_SPLIT] if self.sliced else []
        steps = self._rows.select(
            *self.keys, *self.order, *slicing, scale.alias(SCALE), shift.alias(SHIFT)
        )
        chained = compose_steps(steps, self._partition, self.order)
        start = lit(initial)
        if self.sliced:
            whole_slices = (
                compose_steps(steps.filter(_KEY_IS_SPLIT), self._partition, self.order)
                .groupBy(KEY, _SLICE)
                .agg(
                    *[
                        max_by(part, struct(*self.order)).alias(part)
                        for part in (SCALE, SHIFT)
                    ]
                )
            )
            openings = compose_steps(whole_slices, [KEY], [_SLICE]).select(
                KEY,
                (col(_SLICE) + 1).alias(_SLICE),
                apply_step(start).alias("_opening"),
            )
            chained = chained.join(broadcast(openings), [KEY, _SLICE], "left")
            start = coalesce("_opening", start)
        return chained.select(*self.keys, *self.order, apply_step(start).alias(name))

    @property
    def _partition(self) -> tuple[str, ...]:
        """Whether a key is cut adds no groups, but lets a pass over the cut keys drop the others unshuffled."""
        return (*self.keys, _SLICE, _KEY_IS_SPLIT) if self.sliced else self.keys

    def _window(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(
            *map(desc if backward else asc, self.order)
        )


def machine_timeline(readings: DataFrame, *columns: str | Column) -> Timeline:
    """Each machine's readings in event order, narrowed to their identity and ``columns``."""
    narrow = readings.select("reading_id", "machine_id", "timestamp", *columns)
    return Timeline.of(narrow, ["machine_id"], ["timestamp", "reading_id"])


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _assign_slices(rows: DataFrame, cuts: SplitPoints, position: Column) -> DataFrame:
    """Number each row by the cuts before it: a binary search, unrolled so that it is compiled."""
    rows = cuts.attach_to(rows).withColumn(_SLICE, lit(0))
    for bit in reversed(range(cuts.most_per_key.bit_length())):
        step = 1 << bit
        is_beyond = get("_cuts", col(_SLICE) + (step - 1)) < position
        rows = rows.withColumn(_SLICE, col(_SLICE) + when(is_beyond, step).otherwise(0))
    marks = {
        _KEY_IS_SPLIT: col("_cuts").isNotNull(),
        _IS_SLICE_END: get("_cuts", col(_SLICE)).eqNullSafe(position),
    }
    return rows.withColumns(marks).drop("_cuts")
