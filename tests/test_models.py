"""Test estimates and models against brute-force results, ground truth and held-out data."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from millwatch.models import error_risk, regressions, scrap_reason
from millwatch.models.classifiers import fit_classifier, ramp
from millwatch.models.regimes import FEATURE_COLUMNS, operating_regimes
from millwatch.operators.co_alerting import co_alerting_groups
from millwatch.operators.components import connected_components
from millwatch.operators.similar_sets import (
    LinkRule,
    candidate_pairs,
    find_similar_sets,
    shared_signatures,
)
from millwatch.operators.sketches import DISTINCT_COUNT_COLUMNS, GAUGES, QUANTILES
from millwatch.plans.defaults import CUTOFF
from millwatch.plans.live.jobs import stream_error_risk
from millwatch.plans.models import jobs
from millwatch.plans.statements import statement
from millwatch.schemas import ALERTS, METRICS, READINGS
from millwatch.sources.tables import read_table
from tests.building import (
    at,
    append_data_file,
    make_df,
    make_reading_rows,
    make_readings_df,
)
from tests.comparing import records, run_sql

DATA_DIR_FIXTURES = ["data_dir", "awkward_dir"]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.mark.parametrize("fleet", DATA_DIR_FIXTURES)
def test_percentile_rank_error_is_within_half_a_percent(spark, request, fleet):
    input_dir = request.getfixturevalue(fleet)
    values = defaultdict(list)
    for row in run_sql("SELECT * FROM readings", input_dir).to_pylist():
        for gauge in GAUGES:
            if row[gauge] is not None and math.isfinite(row[gauge]):
                values[row["machine_id"], gauge].append(row[gauge])
    for row in records(jobs.approx_gauge_percentiles(spark, input_dir)):
        exact = sorted(values.pop((row["machine_id"], row["gauge"])))
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(exact),
            exact[0],
            exact[-1],
        )
        for name, quantile in QUANTILES.items():
            low = math.floor((quantile - 0.005) * len(exact))
            high = math.ceil((quantile + 0.005) * len(exact))
            assert (
                exact[max(low, 1) - 1] <= row[name] <= exact[min(high, len(exact) - 1)]
            )
    assert not values


@pytest.mark.parametrize("fleet", DATA_DIR_FIXTURES)
def test_distinct_counts_are_within_five_percent(spark, request, fleet):
    input_dir = request.getfixturevalue(fleet)
    rows_by_period = defaultdict(list)
    for row in run_sql("SELECT * FROM readings", input_dir).to_pylist():
        hour = row["timestamp"].replace(minute=0, second=0, microsecond=0)
        for period in [("hour", hour), ("day", hour.replace(hour=0)), ("all", None)]:
            rows_by_period[period].append(row)
    for estimate in records(jobs.approx_active_counts(spark, input_dir)):
        rows = rows_by_period.pop((estimate["period"], estimate["period_start"]))
        assert estimate["readings"] == len(rows)
        for name, column in DISTINCT_COUNT_COLUMNS.items():
            assert estimate[name] == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.05
            )
    assert not rows_by_period


def test_empty_input_returns_zero_overall_counts(spark, empty_dir):
    assert [
        tuple(row) for row in jobs.approx_active_counts(spark, empty_dir).collect()
    ] == [("all", None, 0, 0, 0, 0)]


def roc_auc(scores, labels):
    margins = scores[labels][:, None] - scores[~labels]
    return (np.sign(margins).mean() + 1) / 2


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize("fleet", DATA_DIR_FIXTURES)
def test_streaming_error_risk_matches_batch_scoring(spark, warehouse, request, fleet):
    input_dir = request.getfixturevalue(fleet)
    histories = defaultdict(list)
    readings_df = read_table(spark, input_dir, READINGS)
    for row in records(
        error_risk.score(error_risk.train(readings_df, CUTOFF), readings_df).orderBy(
            "timestamp", "reading_id"
        )
    ):
        is_scorable = (
            row["state"] == "RUNNING"
            and row["temperature"] is not None
            and math.isfinite(row["temperature"])
        )
        histories[row["machine_id"]].append(
            row if is_scorable else {**row, "risk": None}
        )
    for stream_row in records(
        stream_error_risk(spark, input_dir, warehouse.root, max_files=1)
    ):
        history = histories.pop(stream_row["machine_id"])
        risks = [row["risk"] for row in history if row["risk"]]
        assert all(
            stream_row[name] == pytest.approx(history[-1][name])
            for name in ("reading_id", "state", "risk")
        )
        assert (
            stream_row["scored_readings"],
            stream_row["expected_failures"],
        ) == pytest.approx((len(risks), sum(risks)))
    assert not histories
    model = warehouse.latest_export(error_risk.EXPORT_NAME)
    stream_error_risk(spark, input_dir, warehouse.root)
    assert warehouse.latest_export(error_risk.EXPORT_NAME) == model


def test_scrap_reason_model_beats_majority_class_baseline(spark, history_dir):
    scrap = run_sql(
        "SELECT * FROM readings WHERE scrap_units > 0", history_dir
    ).to_pylist()
    training = [
        row
        for row in scrap
        if row["scrap_reason"] in scrap_reason.REASONS and row["timestamp"] < CUTOFF
    ]
    predictions = records(jobs.scrap_reason_model(spark, history_dir))
    assert sorted(row["reading_id"] for row in predictions + training) == sorted(
        row["reading_id"] for row in scrap
    )
    assert all(
        row["predicted_reason"] in scrap_reason.REASONS and 0 < row["confidence"] <= 1
        for row in predictions
    )

    [(majority_class, _)] = Counter(
        row["scrap_reason"] for row in training
    ).most_common(1)
    labelled = [
        row for row in predictions if row["scrap_reason"] in scrap_reason.REASONS
    ]
    accuracy = np.mean(
        [row["scrap_reason"] == row["predicted_reason"] for row in labelled]
    )
    assert (
        accuracy
        >= np.mean([row["scrap_reason"] == majority_class for row in labelled]) + 0.05
    )


@pytest.mark.parametrize("cutoff, reason", [(at(-1), None), (at(6), "OPERATOR_ERROR")])
def test_classifiers_handle_empty_or_single_class_training_data(
    spark, tmp_path, cutoff, reason
):
    reading = {
        "state": "RUNNING",
        "temperature": 55,
        "scrap_units": 1,
        "scrap_reason": "OPERATOR_ERROR",
    }
    append_data_file(
        tmp_path,
        READINGS,
        make_reading_rows([reading] * 3 + [{"scrap_units": 1, "speed": math.nan}]),
    )
    risks = [
        row["risk"]
        for row in records(jobs.error_risk_model(spark, str(tmp_path), cutoff=cutoff))
    ]
    assert risks and all(0 < risk < 0.51 for risk in risks)
    predictions = records(jobs.scrap_reason_model(spark, str(tmp_path), cutoff=cutoff))
    assert {row["predicted_reason"] for row in predictions} == {reason}


def running(temperature, speed, good, scrap):
    return {
        "state": "RUNNING",
        "temperature": temperature,
        "speed": speed,
        "good_units": good,
        "scrap_units": scrap,
    }


def test_scrap_rate_model_matches_weighted_least_squares(spark):
    rng = np.random.default_rng(0)
    heat = rng.uniform(0, 0.3, 50)
    deviation = rng.uniform(0, 0.2, 50)
    units = rng.integers(1, 30, 50)
    scrap = rng.binomial(units, 0.05 + heat + deviation)
    history = map(
        running, 50 + 100 * heat, 1000 - 1000 * deviation, units - scrap, scrap
    )
    design_matrix = (
        np.column_stack([np.ones(50), heat, deviation]) * np.sqrt(units)[:, None]
    )
    coefficients, [rss], *_ = np.linalg.lstsq(design_matrix, scrap / np.sqrt(units))
    [fit] = records(
        regressions.scrap_rate_model(make_readings_df(spark, list(history)))
    )
    assert list(fit.values()) == pytest.approx(
        [50, units.sum(), *coefficients, math.sqrt(rss / units.sum())]
    )


@pytest.mark.parametrize(
    "conditions", [[(95, 900), (90, 950), (85, 990)], [(51, 990), (52, 980), (57, 930)]]
)
def test_constant_or_collinear_features_yield_null_coefficients(spark, conditions):
    history = [
        running(temperature, speed, 7, n)
        for n, (temperature, speed) in enumerate(conditions)
    ]
    [fit] = records(regressions.scrap_rate_model(make_readings_df(spark, history)))
    assert list(fit.values()) == [3, 24, None, None, None, None]


@pytest.mark.parametrize("fleet", DATA_DIR_FIXTURES)
def test_regimes_converge_with_lower_inertia_than_speed_quartiles(
    spark, warehouse, request, fleet
):
    input_dir = request.getfixturevalue(fleet)
    windows = run_sql(statement("current_windows"), input_dir).to_pandas()
    windows = windows[np.isfinite(windows[list(FEATURE_COLUMNS)]).all(axis=1)]
    assignments = (
        jobs.operating_regimes(spark, input_dir, warehouse.root).toArrow().to_pandas()
    )
    joined = windows.merge(assignments).sort_values(["avg_speed", "id"])
    assert len(joined) == len(windows) == len(assignments)

    values = joined[list(FEATURE_COLUMNS)].to_numpy()
    regimes = joined.regime.to_numpy()
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    distances = np.array(
        [
            np.linalg.norm(points - points[regimes == n].mean(axis=0), axis=1)
            for n in range(4)
        ]
    )
    assert joined.distance.to_numpy() == pytest.approx(
        distances[regimes, np.arange(len(joined))]
    )
    assert (distances.argmin(axis=0) == regimes).mean() >= 0.95
    assert (joined.distance**2).sum() <= sum(
        len(quartile) * quartile.var(axis=0).sum()
        for quartile in np.array_split(points, 4)
    )
    for centroid in records(warehouse.read("regime_centres")):
        assert [centroid[feature] for feature in FEATURE_COLUMNS] == pytest.approx(
            values[regimes == centroid["regime"]].mean(axis=0)
        )


@pytest.mark.parametrize(
    "temperatures", [[], [0.1] * 7, [0.1, 0.7] * 5, [1] * 30 + [2, 3, 50]]
)
def test_regime_count_is_capped_by_distinct_points(spark, temperatures):
    constant_fields = {"machine_id": "A", "avg_speed": 5, "avg_oee": 1}
    rows = [
        {"id": n, "window_start": at(300 * n), "avg_temperature": t, **constant_fields}
        for n, t in enumerate(temperatures)
    ]
    assignments = records(operating_regimes(make_df(spark, METRICS, rows)).windows)
    assert len({row["regime"] for row in assignments}) == len(set(temperatures))
    assert [row["distance"] for row in assignments] == pytest.approx([0] * len(rows))


def test_fit_raises_when_not_converged(spark, data_dir):
    features = {"heat": ramp(col("temperature"), 20, 80)}
    with pytest.raises(RuntimeError, match="not converged"):
        fit_classifier(
            read_table(spark, data_dir, READINGS),
            features,
            expr("state <=> 'ERROR'"),
            classes=2,
            patience=2,
        )
    with pytest.raises(RuntimeError, match="not settled"):
        operating_regimes(read_table(spark, data_dir, METRICS), patience=2)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    "division",
    [(0, 8192, 7), (0, 0, 7), (0, 25, 4096), (5, 8192, 1), (5, 0, 1), (1000, 0, 4096)],
)
def test_co_alerting_groups_match_brute_force(spark, division):
    rng = random.Random(2)
    outages = [[], [], [100], [100, 101], [100, 101, 102], [103, 104]]
    sizes = [0, 0, 1, 3, 6, 19]
    alert_minutes = {
        f"M{n}": {*rng.sample(range(90), rng.choice(sizes)), *rng.choice(outages)}
        for n in range(70)
    }
    alert_minutes = {
        machine: minutes for machine, minutes in alert_minutes.items() if minutes
    }
    edges = [
        (a, b)
        for a, b in combinations(alert_minutes, 2)
        if len(alert_minutes[a] & alert_minutes[b])
        >= max(2, len(alert_minutes[a] | alert_minutes[b]) / 10)
    ]
    components = reference_connected_components(alert_minutes, edges)
    degrees = Counter(machine for edge in edges for machine in edge)
    alerts = [
        {
            "machine_id": machine,
            "alert_level": "CRITICAL",
            "timestamp": at(second, minute),
        }
        for machine, minutes in alert_minutes.items()
        for minute in minutes
        for second in (0, 59)
    ]
    actual = records(
        co_alerting_groups(make_df(spark, ALERTS, alerts), LinkRule(), *division)
    )
    assert sorted(tuple(row.values()) for row in actual) == sorted(
        (
            machine,
            len(minutes),
            degrees[machine],
            min(components[machine]),
            len(components[machine]),
        )
        for machine, minutes in alert_minutes.items()
    )


def test_similarity_join_on_sparse_sets_prunes_most_pairs_without_losing_matches(spark):
    rng, rule = np.random.default_rng(0), LinkRule()
    membership = np.zeros((1200, 20_000), np.float32)
    for index, row in enumerate(membership):
        row[rng.integers(20_000, size=rng.choice([3, 10, 25, 60, 150]))] = 1
        row[np.flatnonzero(membership[index - 1])[:: rng.integers(2, 12)]] = 1
    sizes = membership.sum(axis=1)
    overlaps = membership @ membership.T
    degrees = ((overlaps >= 2) & (11 * overlaps >= sizes[:, None] + sizes)).sum(
        axis=1
    ) - 1
    rows = [
        (str(index), 1, int(row.sum()), np.flatnonzero(row).tolist())
        for index, row in enumerate(membership)
    ]
    sets_df = spark.createDataFrame(
        rows, "key string, weight long, size long, items array<long>"
    )

    actual = (
        find_similar_sets(sets_df, rule, max_listed=8192, block_size=100)
        .groupBy("key")
        .sum("partners")
        .collect()
    )
    assert dict(actual) == {
        str(index): degree for index, degree in enumerate(degrees) if degree
    }
    assert (
        300
        < candidate_pairs(shared_signatures(sets_df, rule, 8192), rule).count()
        < 0.005 * math.comb(len(rows), 2)
    )


def test_plant_wide_outage_is_counted_without_materializing_all_edges(spark):
    alerts_df = spark.range(50_000).selectExpr(
        "string(id) AS machine_id",
        "'CRITICAL' AS alert_level",
        "explode(array(0, 1, 2 + id)) AS minute",
    )
    groups_df = co_alerting_groups(
        alerts_df.selectExpr("*", "timestamp_seconds(60 * minute) AS timestamp")
    )
    assert [
        tuple(row) for row in groups_df.drop("machine_id").distinct().collect()
    ] == [(3, 49_999, "0", 50_000)]


@pytest.mark.parametrize("edges_per_batch", [1, 40, 10_000])
def test_connected_components_handles_chains_of_any_length(spark, edges_per_batch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    nodes = random.Random(4).sample(range(400), 400)
    edges = [
        (a, b) for n, (a, b) in enumerate(zip(nodes, nodes[1:])) if n not in (299, 301)
    ]
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"a": a, "b": b} for a, b in edges + edges[:5] + [(7, 7)]]
        )
    )
    expected = {
        node: min(component)
        for node, component in reference_connected_components(nodes, edges).items()
        if node != min(component)
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
