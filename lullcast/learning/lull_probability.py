"""Model the probability of low generation in an hour, given its forecast and lead time."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, exp, lit, ln

from lullcast.functions.stats import clamp, mean_squared_error
from lullcast.generation.factors import LOW_FACTOR_THRESHOLD
from lullcast.learning.holdout import Backtest, split_train_test_by_time
from lullcast.schemas import VERSION_KEY

log = logging.getLogger(__name__)

# Time constant, in lead days, of the exponential decay applied to a forecast's weight.
LEAD_DECAY_DAYS = 5
RIDGE_PENALTY = 1e-3

_FACTOR_COLUMNS = ("capacity_factor", "solar_factor")


def build_lull_examples(pairs: DataFrame) -> DataFrame:
    """Select the model inputs and the `was_low` label from forecast/actual pairs."""
    was_low = col("actual.is_low").alias("was_low")
    return pairs.select(*VERSION_KEY, "lead_day", *_FACTOR_COLUMNS, was_low)


def train_lull_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression (a few passes over the data) and save it to a new path."""
    labelled = examples.select(
        _build_features(), col("was_low").cast("double").alias("label")
    )
    regression = GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY)
    regression.fit(labelled).save(model_path)


def predict_lulls(forecasts: DataFrame, model_path: str) -> DataFrame:
    """Add the stored model's `low_probability` to power forecasts."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    scored = model.transform(forecasts.select("*", _build_features()))
    return scored.select(*forecasts.columns, col("prediction").alias("low_probability"))


def backtest_lull_model(examples: DataFrame, model_path: str) -> Backtest:
    """Train on the earlier examples and compute Brier scores by lead day on the later ones.

    Falls back to a probability of 0.5 if the training set is empty.
    """
    holdout = split_train_test_by_time(examples, "was_low")
    if holdout.train_count:
        train_lull_model(holdout.train, model_path)
        predictions = predict_lulls(holdout.test, model_path)
    else:
        predictions = holdout.test.withColumn("low_probability", lit(0.5))
    label = col("was_low").cast("double")
    scores = predictions.groupBy("lead_day").agg(
        count("*").alias("examples"),
        mean_squared_error(col("low_probability") - label).alias("brier"),
        mean_squared_error(lit(holdout.train_mean) - label).alias("baseline_brier"),
    )
    log.info(
        "lull model from %d examples: %s", holdout.train_count, sorted(scores.collect())
    )
    return Backtest(predictions.drop(*_FACTOR_COLUMNS), scores)


def _build_features() -> Column:
    """Build features from the log margin to the low threshold, solar factor and lead-time decay.

    The diurnal cycle is known at any lead time, so the solar term stays useful as the rest decays.
    """
    margin = ln(clamp(col("capacity_factor") / LOW_FACTOR_THRESHOLD, 1 / 3, 3.0))
    solar_factor = clamp(coalesce("solar_factor", lit(0.0)), 0.0, 1.0)
    decay = exp(-col("lead_day") / LEAD_DECAY_DAYS)
    features = array(margin, solar_factor, decay, margin * decay, solar_factor * decay)
    return array_to_vector(features).alias("features")
