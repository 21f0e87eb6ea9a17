"""Per-zone regressions computed from aggregates, so a zone's rows are never collected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, sqrt, try_divide, when

from lullcast.forecasts.power import CUT_OUT_KMH
from lullcast.functions.clock import lead_day
from lullcast.functions.stats import mean_squared_error
from lullcast.operators.isotonic import isotonic_fit
from lullcast.operators.reuse import materialize

MIN_YIELD_EXAMPLES = 10
# Above this squared cosine similarity, direct and diffuse radiation are too collinear to separate.
MAX_COLLINEARITY = 0.999999
SPEED_DECIMALS = 6


def fit_solar_yields(matched: DataFrame) -> DataFrame:
    """Fit each zone's direct and diffuse yields (MW per W/m^2) by least squares on lead day 0.

    RMSE is computed in a second pass, since deriving it from the same sums would cause
    catastrophic cancellation when the fit is good.
    """
    columns = (
        "direct_radiation_weighted",
        "diffuse_radiation_weighted",
        "actual_solar_mw",
    )
    examples = materialize(
        matched.filter(lead_day() == 0).select("zone", *columns).dropna()
    )
    x, z, y = map(col, columns)
    xx, zz, xz, xy, zy = (
        F.sum(a * b) for a, b in ((x, x), (z, z), (x, z), (x, y), (z, y))
    )
    is_solvable = (count("*") >= MIN_YIELD_EXAMPLES) & (
        xz * xz < MAX_COLLINEARITY * xx * zz
    )
    determinant = when(is_solvable, xx * zz - xz * xz)
    yields = examples.groupBy("zone").agg(
        count("*").alias("example_count"),
        try_divide(xy * zz - zy * xz, determinant).alias("direct_yield"),
        try_divide(zy * xx - xy * xz, determinant).alias("diffuse_yield"),
    )
    residual = y - col("direct_yield") * x - col("diffuse_yield") * z
    return (
        examples.join(yields, "zone")
        .groupBy(*yields.columns)
        .agg(sqrt(mean_squared_error(residual)).alias("rmse"))
    )


def fit_power_curves(matched: DataFrame) -> DataFrame:
    """Fit a per-zone isotonic regression of output on forecast hub-height wind in 1 km/h bins."""
    speed_bin = floor(F.round("wind_speed_120m_weighted", SPEED_DECIMALS))
    bins = (
        matched.filter((lead_day() == 0) & col("actual_wind_mw").isNotNull())
        .filter(speed_bin.between(0, CUT_OUT_KMH - 1))
        .groupBy("zone", speed_bin.cast("int").alias("speed_bin"))
        .agg(count("*").alias("example_count"), avg("actual_wind_mw").alias("mean_mw"))
    )
    return isotonic_fit(
        bins, ["zone"], "speed_bin", "mean_mw", "example_count", "fitted_mw"
    )
