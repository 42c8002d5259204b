"""Test that injected faults well within the alert thresholds are detected and explained, and healthy windows are not flagged."""

import math
import os
import random

import numpy as np
import pytest

from millwatch.models import anomalies
from millwatch.plans.models import jobs
from millwatch.schemas import ENDURANCE_READINGS, READINGS
from tests.building import at, append_data_file, make_reading_rows, make_readings_df
from tests.comparing import records, run_sql


def make_healthy_reading(rng):
    load = rng.uniform(-1, 1)
    sensors = {
        "temperature": 50 + 3 * load + rng.gauss(0, 0.2),
        "speed": 900 + 50 * load,
    }
    return {"state": "RUNNING", "oee": rng.gauss(0.8, 0.01), **sensors}


def test_fitted_profiles_detect_and_explain_anomalies_in_new_readings(spark):
    rng = random.Random(3)
    profiles = anomalies.fit_profiles(
        make_readings_df(spark, [make_healthy_reading(rng) for _ in range(1200)])
    )
    faults = [
        {},
        {"oee": 0.7},
        {"oee": 0.8},
        {"temperature": 52, "speed": 870},
        {"machine_id": "NEW"},
    ]
    new_readings = [
        {**make_healthy_reading(rng), **fault} for fault in faults for _ in range(60)
    ]
    for row in new_readings[60:120]:
        row["oee"] += rng.gauss(0, 0.01)
    new_readings[181:240] = [make_healthy_reading(rng) for _ in range(59)]
    new_readings[7].update(temperature=math.nan, speed=None)
    new_readings[8].update(temperature=None, speed=949)

    scored = records(
        anomalies.score_windows(
            make_readings_df(spark, new_readings), profiles
        ).orderBy("window_start")
    )
    assert [row["is_anomalous"] for row in scored] == [False, True, True, True, False]
    assert [row["cause"] for row in scored] == [
        None,
        "drift",
        "stuck",
        "combination",
        None,
    ]
    assert [row["sensor"] for row in scored[1:3]] == ["oee", "oee"] and scored[3][
        "sensor"
    ] in ("temperature", "speed")
    assert all(row["anomaly_score"] is not None for row in scored)


def test_job_detects_sustained_drift_in_its_training_data(spark, tmp_path):
    rng = random.Random(0)
    # Degrees above baseline as a function of the elapsed fraction of the history.
    temperature_offsets = {
        "steady": lambda progress: 0,
        "step": lambda progress: 20 * (progress >= 0.9),
        "ramp": lambda progress: 200 * max(progress - 0.9, 0),
        "half": lambda progress: 20 * (progress >= 0.5),
        "glitch_and_step": lambda progress: 900 * (progress == 0.1)
        + 20 * (progress >= 0.9),
    }
    rows = [
        {
            "machine_id": machine_id,
            "timestamp": at(30 * n),
            "temperature": rng.gauss(35, 0.5) + offset_fn(n / 2000),
        }
        for machine_id, offset_fn in temperature_offsets.items()
        for n in range(2000)
    ]
    rows += [
        {"machine_id": f"calm {n}", "temperature": rng.gauss(35, 0.5)}
        for n in range(60)
    ]
    append_data_file(
        tmp_path,
        READINGS,
        make_reading_rows([*rows, {"machine_id": "hot newcomer", "temperature": 55}]),
    )

    scored = records(
        jobs.machine_anomaly_scores(spark, str(tmp_path))
        .where("is_anomalous")
        .orderBy("window_start")
    )
    flagged = {machine_id: [] for machine_id in temperature_offsets}
    for row in scored:
        flagged.setdefault(row["machine_id"], []).append(
            (row["window_start"] - at(0)).total_seconds() // 300
        )
    assert len(flagged.pop("hot newcomer")) == 1
    assert flagged.pop("ramp") in (list(range(182, 200)), list(range(181, 200)))
    last_tenth = list(range(180, 200))
    last_half = list(range(100, 200))
    assert flagged == {
        "steady": [],
        "step": last_tenth,
        "half": last_half,
        "glitch_and_step": [20, *last_tenth],
    }


@pytest.mark.parametrize("fleet", ["data_dir", "awkward_dir", "empty_dir"])
def test_every_window_with_a_finite_value_is_scored_and_few_are_flagged(
    spark, request, fleet
):
    input_dir = request.getfixturevalue(fleet)
    has_value = " OR ".join(f"isfinite({sensor})" for sensor in anomalies.SENSORS)
    sql = f"""SELECT count(*) AS readings, bool_or({has_value}) AS has_value FROM readings
              GROUP BY machine_id, time_bucket(INTERVAL 5 MINUTE, timestamp),
                       if(state IN ('RUNNING', 'IDLE', 'MAINTENANCE', 'ERROR'), state, '')"""
    windows = run_sql(sql, input_dir).to_pylist()
    scored = records(jobs.machine_anomaly_scores(spark, input_dir))
    assert sorted(row["readings"] for row in scored) == sorted(
        row["readings"] for row in windows
    )
    scores = [
        row["anomaly_score"] for row in scored if row["anomaly_score"] is not None
    ]
    assert (
        len(scores) == sum(bool(row["has_value"]) for row in windows)
        and np.isfinite(scores).all()
    )
    assert sum(row["is_anomalous"] for row in scored) <= 0.1 * len(scored)


def test_detects_sustained_fault_per_rig_and_ignores_spikes(spark, tmp_path):
    rng = random.Random(1)

    def make_reading(rig, index):
        load = rng.gauss(0, 1)
        in_fault_period = index >= 450
        speed_load = -load if rig == "mirrored" and in_fault_period else load
        temperature_offset = 9 * (
            rig == "jumped" and in_fault_period or rig == "spiked" and index == 500
        )
        return {
            "machine_id": rig,
            "timestamp": at(10 * index),
            "temperature": 45 + load + rng.gauss(0, 0.3) + temperature_offset,
            "speed": 1000 + 10 * (speed_load + rng.gauss(0, 0.3)),
            "oee": (
                0.8
                if rig == "stuck" and in_fault_period
                else 0.8 - 0.01 * (load + rng.gauss(0, 0.3))
            ),
        }

    rigs = ["sound", "spiked", "jumped", "stuck", "mirrored"]
    append_data_file(
        tmp_path,
        ENDURANCE_READINGS,
        make_reading_rows([make_reading(rig, n) for rig in rigs for n in range(600)]),
    )
    actual = records(jobs.endurance_faults(spark, str(tmp_path)))
    assert {
        row["machine_id"]: (row["faulty_since"], row["cause"], row["sensor"])
        for row in actual
    } == {
        "sound": (None, None, None),
        "spiked": (None, None, None),
        "jumped": (at(4500), "drift", "temperature"),
        "stuck": (at(4500), "stuck", "oee"),
        "mirrored": (at(4500), "combination", "speed"),
    }


def compute_sensor_drift(baseline, current):
    """Return a drift score per sensor, combining its mean shift and the change in its correlations with other sensors."""
    mean_shift = ((current.mean() - baseline.mean()) / baseline.std()).abs() / 3
    return mean_shift + (current.corr().fillna(0) - baseline.corr()).abs().sum()


def test_flags_exactly_the_sample_rigs_that_drift_from_baseline(spark):
    input_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    sensors = list(anomalies.SENSORS)
    runs = run_sql(
        "SELECT * FROM endurance_readings WHERE state = 'RUNNING' ORDER BY timestamp",
        input_dir,
    ).to_pandas()
    expected = {}
    for rig, run in runs.replace([math.inf, -math.inf], math.nan).groupby("machine_id"):
        if len(run) > 1000:
            baseline, segment_size = run[sensors][: len(run) // 3], len(run) // 10
            drifts = [
                compute_sensor_drift(
                    baseline, run[sensors][index * segment_size :][:segment_size]
                )
                for index in range(5, 10)
            ]
            peak_drift = max(drifts, key=max)
            expected[rig] = peak_drift.idxmax() if peak_drift.max() > 0.4 else None
    actual = {
        row["machine_id"]: row["sensor"]
        for row in records(jobs.endurance_faults(spark, input_dir))
    }
    assert {
        rig: sensor for rig, sensor in actual.items() if sensor or rig in expected
    } == expected
