"""Tests with hand-calculated results that verify the definitions independently of any reference implementation."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, now

from millwatch.functions.numbers import round_half_up
from millwatch.functions.text import distinct_values
from millwatch.models import state_chains
from millwatch.operators import (
    audits,
    condition,
    downtime,
    panels,
    production,
    quality,
    views,
)
from millwatch.operators.conformance import conform
from millwatch.operators.metrics import machine_metrics
from millwatch.schemas import KPIS, METRICS, SCRAP
from tests.building import at, make_df, make_readings_df
from tests.comparing import records

COLUMNS = """machine_id timestamp temperature speed state alarm oee target_units produced_units good_units scrap_units
             total_good_units total_scrap_units error_count downtime_incidents scrap_reason""".split()
SAMPLE_READINGS = [
    (
        "A",
        at(0),
        70,
        1000,
        "RUNNING",
        False,
        0.9,
        400,
        100,
        4,
        1,
        90,
        10,
        2,
        1,
        "QUALITY_CHECK",
    ),
    ("A", at(5), 76, 400, "ERROR", True, 0.8, 400, 100, 0, 0, 90, 10, 3, 2, None),
    ("A", at(10), 74, 0, "IDLE", False, 0.7, 400, 100, 0, 0, 90, 10, 3, 2, None),
    (
        "A",
        at(299),
        None,
        1000,
        "RUNNING",
        False,
        0.8,
        400,
        105,
        3,
        2,
        93,
        12,
        3,
        2,
        "MATERIAL_DEFECT",
    ),
    ("A", at(300), 60, 1000, "RUNNING", False, 0.9, 400, 110, 5, 0, 98, 12, 3, 2, None),
    ("B", at(60), 30, 0, "running", None, 0.5, 0, 0, 0, 1, 0, 1, 0, 0, None),
]


@pytest.fixture(scope="module")
def morning(spark):
    return make_readings_df(spark, [dict(zip(COLUMNS, row)) for row in SAMPLE_READINGS])


def assert_columns(df, order_by, **expected):
    table = df.orderBy(*order_by).toArrow()
    for name, values in expected.items():
        has_floats = any(isinstance(value, float) for value in values)
        assert table[name].to_pylist() == (
            pytest.approx(values) if has_floats else values
        ), name


def test_metrics_windows(morning):
    assert_columns(
        machine_metrics(morning),
        ["machine_id", "window_start"],
        window_end=[at(300), at(600), at(300)],
        total_readings=[4, 1, 1],
        avg_temperature=[220 / 3, 60, 30],
        avg_speed=[600, 1000, 0],
        alarm_count=[1, 0, 0],
        running_seconds=[2, 1, 0],
        produced_units=[100, 110, 0],
        good_units=[93, 98, 0],
        scrap_rate=[0.12, 12 / 110, 0],
        defect_count=[11, 3, 0],
        downtime_incidents=[7, 2, 0],
    )


def test_window_duration_and_seconds_per_reading_are_configurable(morning):
    hourly = machine_metrics(morning, window=timedelta(hours=1), seconds_per_reading=5)
    assert_columns(
        hourly,
        ["machine_id"],
        total_readings=[5, 1],
        running_seconds=[15, 0],
        window_end=[at(3600)] * 2,
    )


def test_machine_health_score(morning):
    status = views.current_machine_status(machine_metrics(morning), as_of=at(300))
    expected = {
        "availability_pct": [50, 100, 0],
        "error_pct": [25, 0, 0],
        "health_score": [0.528, 0.802, 0.5],
    }
    assert_columns(status, ["machine_id", "window_start"], **expected)


def test_views_look_back_from_now_by_default(morning):
    assert views.current_machine_status(machine_metrics(morning)).isEmpty()
    assert (
        views.machine_state_analysis(
            machine_metrics(morning.withColumn("timestamp", now()))
        ).count()
        == 2
    )


def test_quality_ewma(morning):
    after_first = 0.8 + 0.2 * (1 - 0.2 * 0.2)
    after_error = 0.95 * after_first
    scores = [
        after_first,
        after_error,
        after_error,
        after_error,
        0.8 * after_error + 0.2 * (1 - 0.2 * 0.1),
        1,
    ]
    assert_columns(quality.quality_ewma(morning), ["reading_id"], quality=scores)


def test_state_duration_is_capped_and_split_at_hour_boundary(spark):
    readings = make_readings_df(
        spark,
        [
            {"timestamp": at(-100), "state": "ERROR"},
            {"timestamp": at(900), "state": "RUNNING"},
        ],
    )
    assert_columns(
        downtime.time_in_state(readings),
        ["hour"],
        hour=[at(-3600), at(0)],
        seconds=[100, 200],
    )
    assert_columns(
        downtime.machine_reliability(readings),
        ["machine_id"],
        mttr_seconds=[300],
        mtbf_seconds=[0],
    )
    assert_columns(
        downtime.downtime_episodes(readings),
        ["started_at"],
        duration_seconds=[1000],
        next_state=["RUNNING"],
    )


def test_adjacent_downtime_intervals_do_not_overlap(spark):
    intervals = {"A": (0, 10), "B": (10, 30), "C": (20, 25)}
    rows = [
        {"machine_id": machine_id, "timestamp": at(second), "state": state}
        for machine_id, bounds in intervals.items()
        for second, state in zip(bounds, ["ERROR", "IDLE"])
    ]
    expected = {
        "peak_machines_down": [2],
        "peak_at": [at(20)],
        "any_down_seconds": [30],
        "machine_down_seconds": [35],
    }
    assert_columns(
        downtime.concurrent_downtime(make_readings_df(spark, rows)),
        ["location"],
        **expected
    )


def test_oee_series_does_not_fall_back_to_superseded_row(spark):
    window_key = {"machine_id": "A", "window_start": at(0)}
    metrics = make_df(
        spark,
        METRICS,
        [
            {**window_key, "id": 1, "avg_oee": 0.5},
            {**window_key, "id": 2, "avg_oee": None},
        ],
    )
    assert panels.oee_series(metrics, at(0), at(0)).isEmpty()


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    event = {"machine_id": "A", "timestamp": at(0), "scrap_units": 1}
    events = make_df(spark, SCRAP, [{**event, "good_units": 2}, event]).select(
        *event, "good_units"
    )
    conformed = conform(events, SCRAP)
    assert_columns(
        conformed,
        ["good_units"],
        scrap_rate=[0, 0],
        job_id=[None, None],
        rejected_for=["good_units", None],
    )
    assert all(row["created_at"] for row in records(conformed))
    assert (
        records(conform(make_df(spark, KPIS, [{}]).drop("scope"), KPIS))[0]["scope"]
        == "factory_overall"
    )


def test_round_half_up_uses_decimal_value(spark):
    values = [23 / 160 * 100, 2.675, -2.675, 1e300, math.inf]
    assert list(
        spark.range(1)
        .select(*[round_half_up(lit(value), 2) for value in values])
        .first()
    ) == [
        14.38,
        2.68,
        -2.68,
        1e300,
        math.inf,
    ]


def test_distinct_values_include_null(morning):
    assert morning.agg(distinct_values("scrap_reason")).first()[0] == [
        "MATERIAL_DEFECT",
        "QUALITY_CHECK",
        None,
    ]


def make_readings_with_states(spark, *states):
    return make_readings_df(spark, [{"state": state} for state in states])


def test_reading_is_dropped_once_global_watermark_reaches_window_end(spark):
    arrivals = [
        ("A", 10),
        ("FAST", 420 - 1e-6),
        ("A", 20),
        ("FAST", 420),
        ("A", 299),
        ("B", 0),
        ("B", 300),
    ]
    rows = [
        {"machine_id": machine_id, "timestamp": at(second), "ingested_at": at(500)}
        for machine_id, second in arrivals
    ]
    assert_columns(
        audits.estimate_watermark_drops(
            make_readings_df(spark, rows),
            [timedelta(seconds=delay) for delay in (0, 120, 121)],
        ),
        ["allowance_seconds"],
        dropped_readings=[3, 2, 0],
        dropped_share=[3 / 7, 2 / 7, 0],
        affected_machines=[2, 2, 0],
    )


def test_machine_id_variants_differ_only_in_case_whitespace_or_unicode_form(spark):
    ids = [
        "MILL_1",
        "MILL_1",
        "mill_1",
        " MILL_1 ",
        "MILL 1",
        "MÜHLE",
        "MÜHLE",
        "MU\u0308HLE",
        "MUHLE",
        "b",
        "B",
    ]
    assert_columns(
        audits.find_machine_id_variants(
            make_readings_df(spark, [{"machine_id": machine_id} for machine_id in ids])
        ),
        ["machine_id"],
        machine_id=[" MILL_1 ", "MU\u0308HLE", "b", "mill_1"],
        usual_id=["MILL_1", "MÜHLE", "B", "MILL_1"],
        usual_readings=[2, 2, 1, 2],
    )


def test_control_limits_are_three_standard_errors_from_overall_rate(spark):
    # The overall scrap rate is 61 / 305 = 0.2, so the limits for an hour of 100 units are 20 +/- 3 * 4 units.
    hourly_units = [(67, 33), (80, 20), (93, 7), (4, 1), (50, -1)]
    rows = [
        {"timestamp": at(3600 * n), "good_units": good, "scrap_units": scrap}
        for n, (good, scrap) in enumerate(hourly_units)
    ]
    assert_columns(
        production.scrap_control_chart(make_readings_df(spark, rows)),
        ["hour"],
        usual_rate=[0.2] * 4,
        lower_limit=[0.08, 0.08, 0.08, 0],
        upper_limit=[0.32, 0.32, 0.32, 0.2 + 1.2 / math.sqrt(5)],
        out_of_control=[True, False, True, False],
    )


def test_sensor_is_stuck_after_ten_identical_values_while_running(spark):
    def make_running_rows(temperature, count):
        return [{"state": "RUNNING", "temperature": temperature}] * count

    ignored_rows = [
        {"state": "IDLE", "temperature": 30},
        *make_running_rows(math.nan, 1),
        *make_running_rows(None, 1),
    ]
    rows = [
        *make_running_rows(50, 9),
        *make_running_rows(50.01, 4),
        *ignored_rows,
        *make_running_rows(50.01, 6),
        *make_running_rows(50, 1),
    ]
    [episode] = records(condition.stuck_sensor_episodes(make_readings_df(spark, rows)))
    assert list(episode.values()) == ["A", "temperature", at(45), at(105), 10, 50.01]


def test_maintenance_effect_compares_15_minutes_before_and_after(spark):
    samples = [
        (-900.000001, 99),
        (-900, 70),
        (-1e-6, 60),
        (0, 40),
        (899.999999, None),
        (900, 99),
    ]
    rows = [
        {"timestamp": at(second), "temperature": temperature, "state": "ERROR"}
        for second, temperature in samples
    ]
    rows[0]["last_maintenance"], rows[1]["last_maintenance"], rows[3]["state"] = (
        at(0),
        at(9000),
        "IDLE",
    )
    assert_columns(
        condition.maintenance_effect(
            make_readings_df(spark, [*rows, {"machine_id": "B", "temperature": 0}])
        ),
        ["serviced_at"],
        readings_before=[2, 0],
        readings_after=[2, 0],
        errors_before=[2, 0],
        errors_after=[1, 0],
        temperature_before=[65, None],
        temperature_after=[40, None],
    )


def test_long_run_shares_match_stationary_distribution_of_smoothed_transitions(spark):
    # The transition probability into RUNNING is 5/8 from itself and 1/4 otherwise, so its share is (1/4) / (3/8 + 1/4).
    readings = make_readings_with_states(
        spark, *["RUNNING"] * 5, None, "ERROR", "error", "IDLE"
    )
    assert_columns(
        state_chains.long_run_state_shares(readings),
        ["state"],
        observed_transitions=[0, 0, 0, 4],
        long_run_share=[0.2, 0.2, 0.2, 0.4],
    )


def test_probability_of_reaching_error_within_60_steps(spark):
    # RUNNING fails with probability 1/50 per step, IDLE takes one step to reach RUNNING, and MAINTENANCE is absorbing.
    readings = make_readings_with_states(
        spark, "IDLE", *["RUNNING"] * 50, "ERROR", "MAINTENANCE"
    )
    probabilities = state_chains.error_reach_probability(readings, steps=60)
    assert_columns(
        probabilities, ["state"], error_probability=[1 - 0.98**59, 0, 1 - 0.98**60]
    )


def test_survival_curve_counts_only_running_time_and_censors_maintenance(spark):
    history = {
        "A": [
            (0, "RUNNING"),
            (30, None),
            (500, "RUNNING"),
            (530, "ERROR"),
            (540, "IDLE"),
            (550, "ERROR"),
        ],
        "B": [
            (0, "RUNNING"),
            (59.999999, "ERROR"),
            (100, "RUNNING"),
            (160, "MAINTENANCE"),
            (170, "RUNNING"),
        ],
        "C": [(0, "RUNNING"), (9000, "ERROR")],
    }
    rows = [
        {"machine_id": machine_id, "timestamp": at(t), "state": state}
        for machine_id in history
        for t, state in history[machine_id]
    ]
    assert_columns(
        downtime.survival_curve(make_readings_df(spark, rows)),
        ["running_minutes"],
        running_minutes=[0, 1, 5],
        at_risk=[5, 3, 1],
        failures=[1, 1, 1],
        censored=[1, 1, 0],
        survival=[4 / 5, 4 / 5 * 2 / 3, 0],
    )
