"""Cross-zone reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.zones import comovement, relief
from lullcast.zones.links import line_limits


def zone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, deduplicated zone links from the configured neighbour lists."""
    return DerivedTables(spark, data_dir).links


def cross_zone_lull_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often linked zones have low output simultaneously and whether pooling would help."""
    tables = DerivedTables(spark, data_dir)
    return comovement.lull_overlap(tables.factors, tables.links)


def cross_zone_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation of wind output between linked zones."""
    tables = DerivedTables(spark, data_dir)
    return comovement.lag_correlation(tables.factors, tables.links)


def lull_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping lulls in linked zones into weather systems."""
    tables = DerivedTables(spark, data_dir)
    return comovement.lull_systems(tables.lulls, tables.links)


def nearest_relief_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count to the nearest zone with normal output for each low-output hour."""
    tables = DerivedTables(spark, data_dir)
    return relief.nearest_relief(tables.factors, tables.links)


def cross_zone_relief_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each lull's shortfall neighbours could have supplied via interconnectors."""
    tables = DerivedTables(spark, data_dir)
    return relief.relief_dispatch(tables.factors, line_limits(tables.interconnectors))


def lull_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether the zone's other plants and imports could meet demand during each lull."""
    tables = DerivedTables(spark, data_dir)
    return relief.lull_adequacy(
        tables.factors, tables.zone_demand, line_limits(tables.interconnectors)
    )
