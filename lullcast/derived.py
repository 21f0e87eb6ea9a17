"""DataFrames shared across reports, derived from a directory of input tables."""

from pyspark.sql import DataFrame

from lullcast.forecasts.power import power_forecast
from lullcast.forecasts.skill import join_actual_factors
from lullcast.generation.factors import capacity_factors
from lullcast.generation.hourly import compute_hourly_means
from lullcast.lulls.events import find_observed_lulls
from lullcast.sources.tables import Tables
from lullcast.warehouse.actuals import current_generation, latest_actuals
from lullcast.warehouse.matching import match_forecasts
from lullcast.warehouse.staging import stage_generation, stage_weather
from lullcast.warehouse.weather import national_weather
from lullcast.zones.links import zone_links


class DerivedTables(Tables):
    """Derived DataFrames, evaluated lazily so a report reads only the columns and rows it needs."""

    @property
    def weather(self) -> DataFrame:
        """Staged forecasts by cell."""
        return stage_weather(self.raw_weather)

    @property
    def generation(self) -> DataFrame:
        """Staged generation, all versions."""
        return stage_generation(self.raw_generation)

    @property
    def national(self) -> DataFrame:
        """Capacity-weighted weather per forecast version."""
        return national_weather(self.weather)

    @property
    def actuals(self) -> DataFrame:
        """Latest wind and solar generation per timestamp."""
        return latest_actuals(self.generation)

    @property
    def matched(self) -> DataFrame:
        """National weather joined to the actuals for the same timestamp."""
        return match_forecasts(self.national, self.actuals)

    @property
    def hourly(self) -> DataFrame:
        """Hourly means of the latest generation for all series."""
        return compute_hourly_means(current_generation(self.generation))

    @property
    def factors(self) -> DataFrame:
        """Actual hourly capacity factors."""
        return capacity_factors(self.actuals, self.grid_cells)

    @property
    def power(self) -> DataFrame:
        """Forecast capacity factors per version."""
        return power_forecast(self.weather)

    @property
    def outcomes(self) -> DataFrame:
        """Forecast capacity factors joined to actual capacity factors."""
        return join_actual_factors(self.power, self.factors)

    @property
    def lulls(self) -> DataFrame:
        """Lulls observed in actual generation."""
        return find_observed_lulls(self.factors)

    @property
    def links(self) -> DataFrame:
        """Pairs of linked zones."""
        return zone_links(self.bidding_zones)
