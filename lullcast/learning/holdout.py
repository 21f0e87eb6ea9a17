"""Time-based train/test split, so a model is evaluated only on hours after its training data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, unix_micros

from lullcast.operators.reuse import materialize


@dataclass(frozen=True)
class Holdout:
    """Training and test sets, with statistics computed from the training set only."""

    train: DataFrame
    test: DataFrame
    train_count: int
    # Mean training label, used as the baseline prediction; None if the training set is empty.
    train_mean: float | None


@dataclass(frozen=True)
class Backtest:
    """Test set predictions, with evaluation metrics for the model and the baseline."""

    predictions: DataFrame
    scores: DataFrame


def split_train_test_by_time(examples: DataFrame, label_col: str) -> Holdout:
    """Split on `valid_time`: the first 75% of the time range is train, the rest is test."""
    materialized = materialize(examples)
    ts = unix_micros("valid_time")
    min_ts, max_ts = materialized.agg(F.min(ts), F.max(ts)).fillna(0).first()
    is_test = (ts - min_ts) * 4 >= (max_ts - min_ts) * 3
    train = materialized.filter(~is_test)
    count, mean = train.agg(F.count("*"), avg(col(label_col).cast("double"))).first()
    return Holdout(train, materialized.filter(is_test), count, mean)
