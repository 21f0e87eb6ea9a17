"""Predict a zone's actual wind capacity factor from its national wind forecast by regression."""

import logging
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, sqrt, try_divide

from lullcast.forecasts.power import wind_capacity_factor
from lullcast.functions.clock import lead_day
from lullcast.functions.stats import clamp, mean_squared_error
from lullcast.generation.factors import compute_installed_capacity
from lullcast.learning.holdout import Backtest, split_train_test_by_time
from lullcast.schemas import VERSION_KEY, WIND_SPEED_COLUMNS

log = logging.getLogger(__name__)

MAX_LEAD_DAY = 1
# Knots of the linear spline, as hub-height wind speeds in km/h.
KNOTS = (0, 10, 20, 30, 40, 50, 70, 100)
RIDGE_PENALTY = 1e-5

_SPEED_COLUMNS = [f"{speed}_weighted" for speed in WIND_SPEED_COLUMNS]


def build_wind_examples(matched: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the complete forecasts for the first two lead days, labelled with `actual_factor`."""
    wind_capacity = compute_installed_capacity(grid).filter(
        col("installed_wind_mw") > 0
    )
    actual_factor = try_divide("actual_wind_mw", "installed_wind_mw")
    return (
        matched.filter(lead_day().between(0, MAX_LEAD_DAY))
        .dropna(subset=["actual_wind_mw", *_SPEED_COLUMNS])
        .join(wind_capacity, "zone")
        .select(*VERSION_KEY, *_SPEED_COLUMNS, actual_factor.alias("actual_factor"))
    )


def train_wind_model(examples: DataFrame, model_path: str) -> None:
    """Fit a ridge regression in one pass over the examples and save it to a new path."""
    # Clamp the label: reporting errors far above installed capacity would dominate least squares.
    label = clamp(col("actual_factor"), 0.0, 1.0)
    regression = LinearRegression(
        regParam=RIDGE_PENALTY, standardization=False, solver="normal"
    )
    regression.fit(examples.select(_build_features(), label.alias("label"))).save(
        model_path
    )


def predict_wind(forecasts: DataFrame, model_path: str) -> DataFrame:
    """Add the stored model's `predicted_factor` to forecasts that have all four wind speeds."""
    scored = LinearRegressionModel.load(model_path).transform(
        forecasts.select("*", _build_features())
    )
    prediction = clamp(col("prediction"), 0.0, 1.0)
    return scored.select(*forecasts.columns, prediction.alias("predicted_factor"))


def backtest_wind_model(examples: DataFrame, model_path: str) -> Backtest:
    """Train on the earlier examples and evaluate the saved model on the later ones.

    Falls back to the generic turbine power curve if the training set is empty.
    """
    holdout = split_train_test_by_time(examples, "actual_factor")
    if holdout.train_count:
        train_wind_model(holdout.train, model_path)
        predictions = predict_wind(holdout.test, model_path)
    else:
        fallback_factor = wind_capacity_factor(col("wind_speed_120m_weighted"))
        predictions = holdout.test.withColumn("predicted_factor", fallback_factor)
    label = col("actual_factor")
    scores = predictions.agg(
        count("*").alias("examples"),
        sqrt(mean_squared_error(col("predicted_factor") - label)).alias("rmse"),
        sqrt(mean_squared_error(lit(holdout.train_mean) - label)).alias(
            "baseline_rmse"
        ),
    )
    log.info("wind model from %d examples: %s", holdout.train_count, scores.first())
    return Backtest(predictions.drop(*_SPEED_COLUMNS), scores)


def _build_features() -> Column:
    """Build features from the generic power curve at each height and a linear spline basis."""
    curves = [wind_capacity_factor(col(speed)) for speed in _SPEED_COLUMNS]
    hub_speed = col("wind_speed_120m_weighted")
    basis = [
        clamp((hub_speed - low) / (high - low), 0.0, 1.0)
        for low, high in pairwise(KNOTS)
    ]
    return array_to_vector(array(*curves, *basis)).alias("features")
