"""Tests that slicing and salting distribute a skewed key across tasks without changing results."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    floor,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from millwatch.functions.measures import (
    max_measure,
    min_measure,
    count_measure,
    sum_measure,
)
from millwatch.operators import skew
from millwatch.operators.timeline import Timeline
from tests.comparing import records


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 2 + ["a", "b"]
    values = [None, None, -3, 0, 1, 8]
    random_rows = [
        {
            "key": rng.choice(keys),
            "time": rng.randrange(6),
            "id": n,
            "x": rng.choice(values),
        }
        for n in range(300)
    ]
    return [*random_rows, {"key": "single", "time": 0, "id": 300, "x": None}]


def group_rows_by_key(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (str(row["key"]), row["time"], row["id"])
    )
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["key"])
    ]


def aggregate_values(agg_func, rows):
    values = [row["x"] for row in rows if row["x"] is not None]
    return agg_func(values) if values else None


@pytest.fixture(params=[1, 20, 1000], ids=lambda size: f"slices_of_{size}")
def timeline(spark, slice_rows, rows, request):
    slice_rows(request.param)
    result = Timeline.of(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["key"], ["time", "id"]
    )
    assert result.sliced == (request.param < len(rows))
    return result


def test_window_functions_match_python_reference(timeline, rows):
    result = timeline.with_previous("id").with_running(
        count=count_measure(), sum=sum_measure("x"), high=max_measure("x")
    )
    result = result.with_remaining(low=min_measure("x")).with_overall(
        whole=sum_measure("x")
    )
    expected = [
        {
            **row,
            "previous_id": group[n - 1]["id"] if n else None,
            "count": n + 1,
            "sum": aggregate_values(sum, group[: n + 1]),
            "high": aggregate_values(max, group[: n + 1]),
            "low": aggregate_values(min, group[n:]),
            "whole": aggregate_values(sum, group),
        }
        for group in group_rows_by_key(rows)
        for n, row in enumerate(group)
    ]
    assert records(result.rows.orderBy("id")) == sorted(
        expected, key=lambda row: row["id"]
    )


def test_trailing_window_frames_span_slices(timeline, rows):
    expected = [
        (row["id"], aggregate_values(sum, group[max(n - 7, 0) : n]))
        for group in group_rows_by_key(rows)
        for n, row in enumerate(group)
    ]
    actual = records(timeline.trailing(7, before=F.sum("x")))
    assert sorted((row["id"], row["before"]) for row in actual) == sorted(expected)


def test_recurrence_propagates_across_slices_and_arrow_batches(spark, timeline, rows):
    expected = {}
    for group in group_rows_by_key(rows):
        value = 2.0
        for row in group:
            value = expected[row["id"]] = (0.97 + row["time"] / 100) * value + (
                row["x"] or 0
            )
    result = timeline.recurrence(
        "value", 0.97 + col("time") / 100, zeroifnull("x").cast("double"), initial=2.0
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        assert {row["id"]: row["value"] for row in records(result)} == pytest.approx(
            expected, rel=1e-12
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, slice_rows, rows, how):
    slice_rows(20)
    labels = {"hot": ["p", "q"], None: ["r"], "single": ["s"], "absent": ["t"]}
    lookup_table = pa.Table.from_pylist(
        [{"key": key, "label": label} for key in labels for label in labels[key]]
    )
    skewed_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    joined = skew.salted_join(
        skewed_df, spark.createDataFrame(lookup_table), ["key"], how
    )
    unmatched = [None] if how == "left" else []
    expected = Counter(
        (row["id"], label)
        for row in rows
        for label in labels.get(row["key"], unmatched)
    )
    assert Counter((row["id"], row["label"]) for row in records(joined)) == expected


def make_skewed_df(spark, num_rows):
    key = when(col("id") < num_rows // 3, -1).otherwise(floor(col("id") / 100))
    return spark.range(num_rows).select("id", key.alias("key"), lit(0).alias("time"))


def test_skewed_key_with_constant_time_is_split_automatically(spark):
    result = (
        Timeline.of(make_skewed_df(spark, 1_500_000), ["key"], ["time", "id"])
        .with_previous("id")
        .rows
    )
    per_task = (
        result.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count_if(col("key") == -1))
    )
    hot_key_counts = [count for _, count in per_task.collect()]
    assert sum(hot_key_counts) == 500_000
    assert max(hot_key_counts) < 250_000


def test_split_point_count_is_capped(spark, slice_rows, monkeypatch):
    slice_rows(1)
    monkeypatch.setattr(skew, "MAX_CUTS", 64)
    split_points = skew.find_split_points(
        make_skewed_df(spark, 300_000), ["key"], col("id")
    )
    assert 0 < split_points.table.agg(F.sum(array_size("_cuts"))).first()[0] <= 64
