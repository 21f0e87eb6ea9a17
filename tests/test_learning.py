"""Tests for model accuracy on holdout data and detection of injected patterns."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lullcast import schemas
from lullcast.derived import DerivedTables
from lullcast.learning import regimes
from lullcast.learning.anomalies import find_anomalies
from lullcast.learning.holdout import split_train_test_by_time
from lullcast.learning.lull_probability import backtest_lull_model, build_lull_examples
from lullcast.learning.wind_power import backtest_wind_model, build_wind_examples
from lullcast.warehouse.actuals import latest_actuals
from lullcast.warehouse.weather import national_weather
from tests.samples import (
    MICROSECOND,
    at,
    cell_hour,
    factors,
    make_dataframe,
    generation,
    reading,
    weather,
)
from tests.support import assert_rows, data_folder, collect_sorted_rows

POWER_SCHEMA = (
    "zone string, valid_time timestamp, ingest_ts timestamp, lead_day int, "
    "wind_factor double, solar_factor double"
)

KEY_COLUMNS = "zone valid_time ingest_ts"


@pytest.fixture(scope="module")
def data(spark):
    return DerivedTables(spark, data_folder("sf0.01"))


def replace_test_labels(examples, backtest, label_col, replacement):
    ((split_time,),) = collect_sorted_rows(
        backtest.predictions.agg(F.min("valid_time"))
    )
    is_training = col("valid_time") < split_time
    return examples.withColumn(
        label_col, when(is_training, col(label_col)).otherwise(replacement)
    )


def test_train_test_split_is_at_75_percent_of_time_range(spark):
    times = [at(0), at(3) - MICROSECOND, at(3), at(4)]
    examples = make_dataframe(
        spark, "valid_time timestamp, y double", zip(times, [1.0, 2.0, 9.0, 9.0])
    )
    holdout = split_train_test_by_time(examples, "y")
    assert (holdout.train_count, holdout.train_mean) == (2, 1.5)
    assert_rows(holdout.test, "valid_time", zip(times[2:]))


def test_wind_model_beats_mean_baseline_without_label_leakage(data, tmp_path):
    examples = build_wind_examples(data.matched, data.grid_cells)
    backtest = backtest_wind_model(examples, f"{tmp_path}/model")
    scores = backtest.scores.first()
    assert scores.rmse <= 0.6 * scores.baseline_rmse
    predictions = collect_sorted_rows(
        backtest.predictions, *KEY_COLUMNS.split(), "predicted_factor"
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)

    relabelled_df = replace_test_labels(examples, backtest, "actual_factor", 0.77)
    refit_predictions = backtest_wind_model(
        relabelled_df, f"{tmp_path}/again"
    ).predictions
    assert_rows(refit_predictions, f"{KEY_COLUMNS} predicted_factor", predictions)


def test_lull_model_beats_base_rate_without_label_leakage(data, tmp_path):
    examples = build_lull_examples(data.outcomes)
    backtest = backtest_lull_model(examples, f"{tmp_path}/model")
    brier_ratio = "sum(examples * brier) / sum(examples * baseline_brier)"
    assert backtest.scores.selectExpr(brier_ratio).first()[0] <= 0.9
    assert (
        backtest.scores.filter("lead_day <= 1").selectExpr(brier_ratio).first()[0]
        <= 0.6
    )
    predictions = collect_sorted_rows(
        backtest.predictions, *KEY_COLUMNS.split(), "low_probability"
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)

    relabelled_df = replace_test_labels(examples, backtest, "was_low", True)
    refit_predictions = backtest_lull_model(
        relabelled_df, f"{tmp_path}/again"
    ).predictions
    assert_rows(refit_predictions, f"{KEY_COLUMNS} low_probability", predictions)


@pytest.mark.parametrize("hours", [1, 2, 40])
def test_models_handle_degenerate_training_data(spark, tmp_path, hours):
    examples = national_weather(
        weather(spark, [cell_hour(hour) for hour in range(hours)])
    ).selectExpr(
        "*",
        "0d as actual_factor",
        "0.5d as capacity_factor",
        "cast(null as double) as solar_factor",
        "0 as lead_day",
        "false as was_low",
    )
    wind_df = backtest_wind_model(examples, f"{tmp_path}/wind").predictions
    lull_df = backtest_lull_model(examples, f"{tmp_path}/lull").predictions
    for predictions in (
        collect_sorted_rows(wind_df, "predicted_factor"),
        collect_sorted_rows(lull_df, "low_probability"),
    ):
        assert predictions
        assert all(0 <= value <= 0.5 for (value,) in predictions)


def test_only_injected_faults_are_flagged_as_anomalies(spark):
    rng = random.Random(4)
    forecast = [0.5] * 4 + [rng.uniform(0, 0.9) for _ in range(500)]
    reported = [0.8 * factor * rng.uniform(0.95, 1.05) for factor in forecast]
    reported[:9] = [0.0, 0.25, 0.6, 7.0, *[0.3] * 5]
    power_df = make_dataframe(
        spark,
        POWER_SCHEMA,
        [("DE", at(hour), at(hour), 0, factor) for hour, factor in enumerate(forecast)],
    )
    rows = [reading(hour, onshore=factor * 100) for hour, factor in enumerate(reported)]
    rows += [
        reading(0, zone="no weather"),
        reading(0.25, zone="no weather", onshore=-0.1),
    ]
    grid = make_dataframe(
        spark,
        schemas.GRID_CELLS_SCHEMA,
        [(z, 0, 50, 8, 100, 0) for z in ("DE", "no weather")],
    )
    anomalies = find_anomalies(power_df, latest_actuals(generation(spark, rows)), grid)
    kinds = ["outage", "shortfall", "excess", "impossible", *["stuck"] * 5]
    expected = [("DE", at(hour), kind) for hour, kind in enumerate(kinds)]
    assert_rows(
        anomalies,
        "zone hour_start kind",
        [*expected, ("no weather", at(0), "impossible")],
    )


@pytest.mark.parametrize("technology", ["wind", "solar"])
def test_detects_long_outages_and_curtailments(spark, technology):
    rng = random.Random(5)
    power_rows = []
    generation_rows = []
    injected_faults = {}
    for percent, output_ratio in itertools.product((5, 15, 30), (0.0, 0.4)):
        zone = f"{percent} percent at {output_ratio}"
        injected_faults[zone] = {at(hour) for hour in range(100, 100 + 5 * percent)}
        for hour in range(500):
            factor = rng.uniform(0.3, 0.9)
            mw = (
                80
                * factor
                * rng.gauss(1, 0.06)
                * (output_ratio if at(hour) in injected_faults[zone] else 1)
            )
            power_rows.append((zone, at(hour), at(hour), 0, factor, factor))
            generation_rows.append(reading(hour, zone=zone, onshore=mw, solar=mw))
    generation_rows += [
        reading(hour, zone="stuck", onshore=7.0, solar=7.0) for hour in range(5)
    ]
    injected_faults["stuck"] = {at(hour) for hour in range(5)}
    anomalies = find_anomalies(
        make_dataframe(spark, POWER_SCHEMA, power_rows),
        latest_actuals(generation(spark, generation_rows)),
        make_dataframe(
            spark,
            schemas.GRID_CELLS_SCHEMA,
            [(zone, 0, 50, 8, 100, 100) for zone in injected_faults],
        ),
    )
    flagged_rows = collect_sorted_rows(
        anomalies.filter(f"technology = '{technology}'"), "zone", "hour_start"
    )
    for zone, fault_hours in injected_faults.items():
        flagged_hours = {
            hour for flagged_zone, hour in flagged_rows if flagged_zone == zone
        }
        assert len(flagged_hours & fault_hours) >= 0.9 * max(
            len(flagged_hours), len(fault_hours)
        ), zone


def test_regimes_separate_synthetic_weather_patterns(spark):
    rng = random.Random(6)
    wind_speeds_by_zone = {"DE": (5, 40, 20), "FR": (5, 10, 60)}
    rows = [
        cell_hour(hour, zone=zone, wind=wind_speeds[hour // 24 % 3] + rng.random())
        for zone, wind_speeds in wind_speeds_by_zone.items()
        for hour in range(12 * 24 + 5)
    ]
    grid = make_dataframe(spark, schemas.GRID_CELLS_SCHEMA, zip(wind_speeds_by_zone))
    daily_weather = regimes.aggregate_daily_weather(
        national_weather(weather(spark, [*rows, cell_hour(None)])), grid
    )
    assignments = regimes.assign_regimes(daily_weather, regimes=3)
    assert_rows(
        assignments,
        "day regime",
        [(at(day * 24).date(), day % 3 + 1) for day in range(12)],
    )

    factors_df = factors(spark, {"DE": ([0.01] * 24 + [0.5] * 48) * 4})
    assert_rows(
        regimes.build_regime_profiles(daily_weather, assignments, factors_df),
        "zone regime days lull_share lull_lift",
        [("DE", 1, 4, 1.0, 3.0), ("DE", 2, 4, 0.0, 0.0), ("DE", 3, 4, 0.0, 0.0)]
        + [("FR", regime, 4, None, None) for regime in (1, 2, 3)],
    )
