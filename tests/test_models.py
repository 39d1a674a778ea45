"""Test jobs that have no SQL equivalent against NumPy or by their accuracy on held-out rows."""

import json
import math
import unicodedata

import numpy as np
import pytest

from fleetpulse.crosscheck import prepend_shared_views
from fleetpulse.functions.times import to_millis
from fleetpulse.plans.gateways.effects import signal_effects
from fleetpulse.plans.models.battery import battery_life_model
from fleetpulse.plans.models.labels import measure_label_model
from fleetpulse.plans.models.profiles import reading_outliers, sensor_profile_clusters
from fleetpulse.plans.models.silence import silence_risk_model
from fleetpulse.plans.telemetry.readings import QUANTILES, approx_reading_quantiles
from fleetpulse.settings import DAY, DEFAULTS
from tests.awkward import generate_edge_case_fleet
from tests.support import (
    assert_same_rows,
    make_daily_reports,
    make_single_sensor_tables,
    run_sql,
    write_snapshot,
)

MEASURE_KEYWORDS = DEFAULTS.vocabulary.measure_keywords
MODELS = [
    signal_effects,
    battery_life_model,
    measure_label_model,
    reading_outliers,
    sensor_profile_clusters,
    silence_risk_model,
    approx_reading_quantiles,
]


def query_to_pandas(source, sql):
    return run_sql(source, prepend_shared_views(sql)).to_pandas()


def write_fleet_snapshot(directory, readings):
    """Write one sensor per ``(temperature, consumption, voltage, rssi)`` tuple, each with a 100-day battery forecast."""
    keys = (
        "temperature",
        "batteryConsumption",
        "initialBatteryVoltage",
        "lastCollectRSSI",
    )
    forecast = to_millis(DEFAULTS.as_of + 100 * DAY)
    reports = (
        {
            "id": f"S{n}",
            "gatewayId": "G",
            "batteryLifeForecast": forecast,
            **dict(zip(keys, values)),
        }
        for n, values in enumerate(readings)
    )
    return write_snapshot(directory, endpoint_summaries=make_daily_reports(reports))


@pytest.mark.parametrize("model", MODELS)
def test_empty_fleet_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_signal_effects_match_ridge_regression(spark, request, snapshot):
    source = request.getfixturevalue(snapshot)
    pairs = query_to_pandas(
        source,
        """SELECT sensor, gateway_id, avg(rssi) AS dbm FROM reports
        WHERE report_type = 'DAILY' AND sensor IS NOT NULL AND gateway_id IS NOT NULL AND rssi < 0
        GROUP BY ALL""",
    )
    devices = {("sensor", name): pairs.sensor == name for name in set(pairs.sensor)}
    devices |= {
        ("gateway", name): pairs.gateway_id == name for name in set(pairs.gateway_id)
    }
    design = np.array(list(devices.values()), dtype=float)
    mean = pairs.dbm.mean()
    effects = np.linalg.solve(
        design @ design.T + np.eye(len(devices)), design @ (pairs.dbm - mean)
    )

    actual = {
        (row.kind, row.device_id): row
        for row in signal_effects(spark, source).collect()
    }
    assert actual.keys() == devices.keys()
    assert [actual[device].pairs for device in devices] == design.sum(axis=1).tolist()
    assert [actual[device].adjusted_rssi for device in devices] == pytest.approx(
        mean + effects, abs=1e-6
    )


def test_outlier_scores_are_squared_mahalanobis_distances(spark, sample):
    sensors = query_to_pandas(
        sample,
        "SELECT sensor, temperature, consumption, initial_voltage, rssi FROM summaries WHERE rssi < 0",
    )
    features = sensors.dropna().set_index("sensor").sort_index()
    centred = (features - features.mean()).to_numpy()
    expected = (centred @ np.linalg.inv(features.cov()) * centred).sum(axis=1)
    actual = reading_outliers(spark, sample).orderBy("sensor").toPandas()
    assert actual.sensor.tolist() == features.index.tolist()
    assert actual.score.tolist() == pytest.approx(expected, rel=1e-9)
    assert actual.is_outlier.tolist() == (expected > 18.47).tolist()


@pytest.mark.parametrize(
    "readings",
    [
        [(n, n**2, n**3, -(n**4)) for n in range(1, 5)],
        [(n, n**2, 3.6, -(n**3)) for n in range(1, 12)],
        [(n, n**2, 0.1 * n + 0.3 * n**2, -(n**3)) for n in range(1, 12)],
    ],
    ids=["too few", "constant", "collinear"],
)
def test_outlier_scores_are_null_for_singular_covariance(spark, tmp_path, readings):
    rows = reading_outliers(spark, write_fleet_snapshot(tmp_path, readings)).collect()
    assert [(row.score, row.is_outlier) for row in rows] == [(None, None)] * len(
        readings
    )


def test_models_tolerate_extreme_reading(spark, tmp_path):
    readings = [(n, 0.01 * n**2, 3 + n % 3, -60 - n % 7) for n in range(1, 20)] + [
        (1e300, 0.1, 3, -70)
    ]
    source = write_fleet_snapshot(tmp_path, readings)
    assert sum(
        row.score for row in reading_outliers(spark, source).collect()
    ) == pytest.approx(4 * 19)
    assert (
        len({row.cluster for row in sensor_profile_clusters(spark, source).collect()})
        == 5
    )
    assert all(
        math.isfinite(row.predicted_days)
        for row in battery_life_model(spark, source).collect()
    )


def test_identical_sensors_get_identical_predictions(spark, tmp_path):
    source = write_fleet_snapshot(tmp_path, [(30, 0.1, 3.6, -70)] * 2)
    assert [
        row.cluster for row in sensor_profile_clusters(spark, source).collect()
    ] == [0, 0]
    assert [
        round(row.predicted_days) for row in battery_life_model(spark, source).collect()
    ] == [100, 100]


def test_profile_clusters_are_compact_and_converged(spark, sample):
    sensors = sensor_profile_clusters(spark, sample).toPandas()
    readings = sensors[["temperature", "consumption", "rssi"]]
    features = (readings - readings.mean()) / readings.std(ddof=0)
    centroids = features.groupby(sensors.cluster).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == list(range(5))
    assert distances[sensors.index, sensors.cluster].sum() <= 0.55 * features.size
    assert (distances.argmin(axis=1) == sensors.cluster).mean() >= 0.9


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample):
    groups = query_to_pandas(
        sample,
        """SELECT hardware, reading, list(value) FROM (
            UNPIVOT (SELECT hardware, temperature, consumption AS batteryConsumption,
                            initial_voltage AS initialBatteryVoltage,
                            if(rssi < 0, rssi, NULL) AS lastCollectRSSI
                     FROM reports WHERE report_type = 'DAILY')
            ON COLUMNS(* EXCLUDE hardware) INTO NAME reading VALUE value) GROUP BY ALL""",
    )
    expected = {
        (hardware, reading): values for hardware, reading, values in groups.to_numpy()
    }
    actual = {
        (row.hardware, row.reading): row
        for row in approx_reading_quantiles(spark, sample).collect()
    }
    assert actual.keys() == expected.keys()
    for group, values in expected.items():
        assert actual[group].value_count == len(values)
        for name, probability in QUANTILES.items():
            estimate = actual[group][name]
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= probability
                <= (values <= estimate).mean() + 0.005
            )


def test_battery_life_beats_median_baseline_on_held_out_sensors(spark, sample):
    sensors = battery_life_model(spark, sample).toPandas()
    assert len(sensors) == len(query_to_pandas(sample, "SELECT sensor FROM summaries"))
    assert sensors.predicted_days.between(0, 7300).all()
    labelled = sensors.dropna(subset="days_left")
    test_set = labelled[labelled.held_out]
    median = labelled[~labelled.held_out].days_left.median()
    assert len(test_set) >= 100
    assert (test_set.predicted_days - test_set.days_left).abs().mean() <= 0.7 * (
        median - test_set.days_left
    ).abs().mean()


def test_silence_risk_meets_minimum_auc_on_held_out_positions(spark, large_sample):
    positions = silence_risk_model(spark, large_sample).toPandas()
    assert positions.risk.between(0, 1).all()
    test_set = positions[positions.held_out]
    silent_risks = test_set.risk[test_set.fell_silent].to_numpy()
    reporting_risks = test_set.risk[~test_set.fell_silent].to_numpy()
    assert min(len(silent_risks), len(reporting_risks)) >= 100
    assert (silent_risks[:, None] > reporting_risks).mean() >= 0.62


def test_silence_risk_scores_eligible_positions_without_data_leakage(
    spark, awkward, tmp_path
):
    actual = silence_risk_model(spark, awkward).orderBy("position_id").collect()
    expected = query_to_pandas(
        awkward,
        """SELECT position_id, silent, board_id % 5 = 0 FROM diagnosed
        WHERE NOT explained AND sensor IN (
            SELECT sensor FROM daily WHERE reported_at >= '2024-01-17' AND reported_at < '2024-01-24')""",
    )
    assert_same_rows([row[:3] for row in actual], expected.itertuples(index=False))

    tables = generate_edge_case_fleet()
    tables["endpoint_summaries"] = [
        row
        for row in tables["endpoint_summaries"]
        if str(row["reported_at"]) < "2024-01-24"
    ]
    pre_cutoff_rows = (
        silence_risk_model(spark, write_snapshot(tmp_path, **tables))
        .orderBy("position_id")
        .collect()
    )
    assert [row.risk for row in pre_cutoff_rows] == pytest.approx(
        [row.risk for row in actual]
    )


def test_silence_risk_handles_single_class_training_data(spark, tmp_path):
    tables = make_single_sensor_tables({"batch": "L1"})
    tables["endpoint_summaries"][0]["reported_at"] -= 9 * DAY
    (row,) = silence_risk_model(spark, write_snapshot(tmp_path, **tables)).collect()
    assert 0 < row.risk < 0.5


def test_label_suggestions_match_rules_and_tolerate_accent_differences(
    spark, large_sample
):
    def normalize_text(text):
        return (
            unicodedata.normalize("NFD", text.lower())
            .encode("ascii", "ignore")
            .decode()
        )

    def classify_ignoring_accents(label):
        keywords = (
            (word, measure_type)
            for measure_type, words in MEASURE_KEYWORDS.items()
            for word in words
        )
        return next(
            (
                measure_type
                for word, measure_type in keywords
                if normalize_text(word) in normalize_text(label)
            ),
            None,
        )

    positions = measure_label_model(spark, large_sample).toPandas()
    assert set(positions.suggested_type) == set(MEASURE_KEYWORDS)
    test_set = positions[positions.held_out & (positions.rule_type != "Outro")]
    assert (test_set.suggested_type == test_set.rule_type).mean() >= 0.85
    unmatched = positions[positions.rule_type == "Outro"]
    expected_types = unmatched.label.map(classify_ignoring_accents).dropna()
    assert len(expected_types) >= 100
    assert (
        unmatched.suggested_type[expected_types.index] == expected_types
    ).mean() >= 0.7


@pytest.mark.parametrize(
    ("known", "suggested"), [("Pressão", "Pressão"), ("Umidade", None)]
)
def test_label_suggestions_come_only_from_types_seen_in_training(
    spark, tmp_path, known, suggested
):
    positions = [
        {
            "position_id": n,
            "sys_sensor_type_id": 2,
            "details": json.dumps({"measures": [{"label": label}]}),
        }
        for n, label in {1: known, 2: "", 5: "Nível"}.items()
    ]
    lookups = [{"lookup_id": 2, "kind": "sys_sensor_type", "name": "Mod Bus"}]
    suggestions_df = measure_label_model(
        spark, write_snapshot(tmp_path, positions=positions, lookups=lookups)
    )
    assert [row.suggested_type for row in suggestions_df.collect()] == [suggested] * 3
