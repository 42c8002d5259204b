"""Data quality audits: payload profiling, rule validation and late-arrival analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    min_by,
    struct,
    trim,
    unix_micros,
    when,
)

from millwatch.functions.measures import max_measure, count_measure
from millwatch.functions.numbers import safe_divide
from millwatch.functions.payloads import (
    FAILED,
    OUTCOMES,
    validate_fields,
    extract_key_layout,
)
from millwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_seconds,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from millwatch.operators.skew import salted_join
from millwatch.operators.timeline import Timeline
from millwatch.schemas import MESSAGE, METRICS, READINGS, SCRAP
from millwatch.session import materialize
from millwatch.vocabulary import ALLOWED_LATENESS, METRICS_WINDOW, SHIFTS, STATES

# The documented inclusive range of each gauge and the allowed values of each categorical field.
GAUGE_RANGES = {
    "temperature": (20, 80),
    "speed": (0, 1200),
    "oee": (0, 1),
    "quality_score": (0, 1),
}
ALLOWED_VALUES = {"state": STATES, "shift": SHIFTS}

CANDIDATE_WATERMARK_DELAYS = (
    timedelta(0),
    MINUTE,
    ALLOWED_LATENESS,
    5 * MINUTE,
    15 * MINUTE,
    HOUR,
    DAY,
)


def profile_payload_keys(records: DataFrame) -> DataFrame:
    """Count the occurrences and null values of each top-level JSON key per firmware version.

    Millions of payloads share a few key layouts, so layouts are aggregated before being exploded into keys.
    """
    layouts = (
        records.select(inline(extract_key_layout("value", "firmware_version")))
        .filter(col("keys").isNotNull())
        .groupBy("firmware_version", "keys", "is_null")
        .agg(count("*").alias("objects"))
    )
    # A null sentinel key is appended to every layout to count the total number of objects.
    value_is_null = get(
        "is_null", array_position("keys", col("json_key")).cast("int") - 1
    )
    counts = materialize(
        layouts.withColumn(
            "json_key", explode(array_append(array_distinct("keys"), None))
        )
        .groupBy("firmware_version", "json_key")
        .agg(
            F.sum("objects").alias("messages"),
            F.sum(when(value_is_null, col("objects")).otherwise(0)).alias(
                "null_values"
            ),
        )
    )
    totals = counts.filter(col("json_key").isNull()).select(
        "firmware_version", col("messages").alias("objects")
    )
    return salted_join(
        counts.filter(col("json_key").isNotNull()), totals, ["firmware_version"]
    ).select(
        "firmware_version",
        "json_key",
        "messages",
        "null_values",
        (col("messages") / col("objects")).alias("share"),
        col("json_key").isin(*MESSAGE.columns).alias("known"),
    )


def count_conversion_failures(records: DataFrame) -> DataFrame:
    """Count the JSON objects in which each non-string message field is missing, unparseable or valid.

    A machine's payloads share a few outcome patterns, which are aggregated before being exploded into fields.
    """
    fields = [field for field in MESSAGE.fields if field.type != "string"]
    field_names = lit([field.name for field in fields])
    outcomes = (
        records.select(
            inline(validate_fields("value", fields, sender=MESSAGE["machine_id"]))
        )
        .filter("is_object")
        .groupBy("machine_id", col("outcomes").alias("outcome"))
        .agg(count("*").alias("objects"), field_names.alias("field"))
        .select("machine_id", "objects", inline(arrays_zip("field", "outcome")))
    )
    # Emit a row for every field, even if the log contains no JSON objects.
    all_fields = records.sparkSession.range(1, numPartitions=1).select(
        explode(field_names).alias("field")
    )
    return (
        outcomes.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            *[
                F.sum(
                    when(col("outcome") == outcome, col("objects")).otherwise(0)
                ).alias(outcome)
                for outcome in OUTCOMES
            ],
            count_distinct(when(col("outcome") == FAILED, col("machine_id"))).alias(
                "failing_machines"
            ),
        )
    )


def _violation_conditions() -> dict[str, Column]:
    """Return the violation predicate for each validated column. Length limits come from the target tables."""
    free_text_columns = set(MESSAGE.columns) - set(ALLOWED_VALUES)
    length_limited_fields = [
        field
        for field in (*METRICS.fields, *SCRAP.fields)
        if field.max_length and field.name in free_text_columns
    ]
    return {
        **{
            name: ~col(name).between(low, high)
            for name, (low, high) in GAUGE_RANGES.items()
        },
        **{name: col(name) < 0 for name in ("good_units", "scrap_units")},
        **{name: ~col(name).isin(*values) for name, values in ALLOWED_VALUES.items()},
        **{
            field.name: length(field.name) > field.max_length
            for field in length_limited_fields
        },
    }


def find_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that fail validation, with a ``broken_rules`` array. Nulls are not violations."""
    violations = [
        when(condition, rule) for rule, condition in _violation_conditions().items()
    ]
    return readings.filter(coalesce(*violations).isNotNull()).select(
        *READINGS.columns, array_compact(array(*violations)).alias("broken_rules")
    )


def count_violations(invalid_readings: DataFrame, readings: DataFrame) -> DataFrame:
    """Count violations per machine and rule, with their share of the machine's readings and first and last times."""
    return (
        invalid_readings.select(
            "machine_id", "timestamp", explode("broken_rules").alias("rule")
        )
        .groupBy("machine_id", "rule")
        .agg(
            count("*").alias("violations"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .join(
            readings.groupBy("machine_id").agg(count("*").alias("readings")),
            "machine_id",
        )
        .withColumn("share", col("violations") / col("readings"))
        .select("machine_id", "rule", "violations", "share", "first_at", "last_at")
    )


def arrival_lateness(
    readings: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count late and out-of-order readings per machine, with the minimum, exact median and maximum ingestion delay.

    The median is selected by rank because Spark's ``median`` would buffer all of a machine's delays in memory. Each
    reading appears twice in one timeline, ordered by arrival and by delay, so both orderings share the input scans.
    """
    delay = micros_between("timestamp", "ingested_at")
    by_delay = col("by_delay")
    arrivals = readings.select("machine_id", "reading_id", "timestamp", "ingested_at")
    duplicated = arrivals.withColumn("by_delay", explode(lit([False, True])))
    with_sort_key = duplicated.withColumn(
        "place", when(by_delay, delay).otherwise(unix_micros("ingested_at"))
    )
    is_median_row = by_delay & (2 * col("rank") - col("size")).between(0, 2)
    return (
        Timeline.of(with_sort_key, ["machine_id", "by_delay"], ["place", "reading_id"])
        .with_measures(
            running={
                "rank": count_measure(),
                "newest_so_far": max_measure("timestamp"),
            },
            overall={"size": count_measure()},
        )
        .rows.groupBy("machine_id")
        .agg(
            count_if(by_delay).alias("readings"),
            count_if(by_delay & (delay > to_micros(allowed_lateness))).alias(
                "late_readings"
            ),
            count_if(~by_delay & (col("timestamp") < col("newest_so_far"))).alias(
                "out_of_order"
            ),
            as_seconds(F.min(delay)).alias("min_delay_seconds"),
            as_seconds(avg(when(is_median_row, delay))).alias("median_delay_seconds"),
            as_seconds(F.max(delay)).alias("max_delay_seconds"),
        )
    )


def estimate_watermark_drops(
    readings: DataFrame,
    watermark_delays: Sequence[timedelta] = CANDIDATE_WATERMARK_DELAYS,
    window: timedelta = METRICS_WINDOW,
) -> DataFrame:
    """Estimate an upper bound on the readings a windowed stream would drop for each watermark delay.

    A window closes once any machine's event time passes its end by the watermark delay, so one fast clock makes every
    other machine late. Larger micro-batches drop fewer readings because they advance the watermark less often.
    """
    arrivals = readings.select("ingested_at", "reading_id", "machine_id", "timestamp")
    lateness_micros = micros_between(
        shift_time(floor_time("timestamp", window), window), "newest_so_far"
    )
    drop_counts = [
        struct(
            lit(delay.total_seconds()).alias("allowance_seconds"),
            count_if(lateness_micros >= to_micros(delay)).alias("lost"),
        )
        for delay in watermark_delays
    ]
    return (
        Timeline.of(arrivals, [], ["ingested_at", "reading_id"])
        .with_running(newest_so_far=max_measure("timestamp"))
        .rows.groupBy("machine_id")
        .agg(count("*").alias("readings"), array(*drop_counts).alias("losses"))
        .select("readings", inline("losses"))
        .groupBy("allowance_seconds")
        .agg(
            F.sum("lost").alias("dropped_readings"),
            safe_divide(F.sum("lost"), F.sum("readings")).alias("dropped_share"),
            count_if(col("lost") > 0).alias("affected_machines"),
        )
        .orderBy("allowance_seconds")
    )


def find_machine_id_variants(readings: DataFrame) -> DataFrame:
    """Find machine IDs that differ from a more frequent ID only in case, Unicode form or surrounding spaces.

    All other jobs match IDs exactly, so a variant splits a machine's history in two.
    """
    id_variants = materialize(
        readings.groupBy("machine_id").agg(
            count("*").alias("readings"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    ).withColumn("folded", collate(trim("machine_id"), "UNICODE_CI"))
    canonical_ids = id_variants.groupBy("folded").agg(
        min_by("machine_id", struct(-col("readings"), "machine_id")).alias("usual_id"),
        F.max("readings").alias("usual_readings"),
    )
    return (
        id_variants.join(canonical_ids, "folded")
        .filter(col("machine_id") != col("usual_id"))
        .drop("folded")
    )
