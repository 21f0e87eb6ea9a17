"""Column names and explicit schemas for all inputs. Schema inference is not used."""

import re
from collections.abc import Iterable

# Hourly forecast variables: wind speeds in km/h, radiation in W/m^2.
WIND_SPEED_COLUMNS = (
    "wind_speed_10m",
    "wind_speed_80m",
    "wind_speed_120m",
    "wind_speed_180m",
)
RADIATION_COLUMNS = ("shortwave_radiation", "direct_radiation", "diffuse_radiation")
WEATHER_VARIABLES = WIND_SPEED_COLUMNS + RADIATION_COLUMNS

# Maps each generation source header staged in the warehouse to its measure column.
STAGED_SERIES = {
    "Biomass - Actual Aggregated": "biomass_mw",
    "Fossil Brown coal/Lignite - Actual Aggregated": "fossil_brown_coal_lignite_mw",
    "Fossil Coal-derived gas - Actual Aggregated": "fossil_coal_derived_gas_mw",
    "Fossil Gas - Actual Aggregated": "fossil_gas_mw",
    "Fossil Hard coal - Actual Aggregated": "fossil_hard_coal_mw",
    "Fossil Oil - Actual Aggregated": "fossil_oil_mw",
    "Geothermal - Actual Aggregated": "geothermal_mw",
    "Hydro Pumped Storage - Actual Aggregated": "hydro_pumped_storage_mw",
    "Hydro Pumped Storage - Actual Consumption": "hydro_pumped_storage_consumption_mw",
    "Hydro Run-of-river and poundage - Actual Aggregated": "hydro_run_of_river_mw",
    "Hydro Water Reservoir - Actual Aggregated": "hydro_water_reservoir_mw",
    "Other - Actual Aggregated": "other_mw",
    "Other renewable - Actual Aggregated": "other_renewable_mw",
    "Solar - Actual Aggregated": "solar_mw",
    "Waste - Actual Aggregated": "waste_mw",
    "Wind Offshore - Actual Aggregated": "wind_offshore_mw",
    "Wind Onshore - Actual Aggregated": "wind_onshore_mw",
}
MEASURES = tuple(STAGED_SERIES.values())
KNOWN_HEADERS = (*STAGED_SERIES, "Nuclear - Actual Aggregated")

PULL_KEY = ("zone", "ingest_ts")
INSTANT_KEY = ("zone", "valid_time")
VERSION_KEY = ("zone", "valid_time", "ingest_ts")
CELL_VERSION_KEY = (*VERSION_KEY, "lat", "lon")
PARTITION_KEY = ("zone", "ingest_date")

CELL_COLUMNS = ("lat", "lon", "wind_mw", "solar_mw")
STAMP_COLUMNS = (*VERSION_KEY, "ingest_date")
WEATHER_COLUMNS = (*STAMP_COLUMNS, *CELL_COLUMNS, *WEATHER_VARIABLES)


def plain_name(header: str) -> str:
    """Normalize a source header to a column name that needs no quoting."""
    return re.sub(r" - |[ /-]", "_", header.lower())


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{quoted(name)} double" for name in names)


def _build_landing_schema(value_columns: Iterable[str]) -> str:
    return (
        f"valid_time timestamp, ingest_ts timestamp, {_double_columns_ddl(value_columns)}, "
        "zone string, ingest_date date"
    )


LANDED_WEATHER_SCHEMA = _build_landing_schema(CELL_COLUMNS + WEATHER_VARIABLES)
LANDED_GENERATION_SCHEMA = _build_landing_schema(KNOWN_HEADERS)
PLAIN_GENERATION_SCHEMA = _build_landing_schema(map(plain_name, KNOWN_HEADERS))
FORECAST_PAYLOADS_SCHEMA = (
    "pull_id bigint, zone string, pulled_at timestamp, body string"
)
GENERATION_REPORTS_SCHEMA = (
    "zone string, pulled_at timestamp, local_time string, "
    "production_type string, direction string, mw double"
)
REGISTER_RECORDS_SCHEMA = (
    "record_id bigint, unit_id bigint, file_name string, xml_text string"
)
REGISTER_UPDATES_SCHEMA = (
    "update_id bigint, unit_id bigint, changed_at timestamp, xml_text string"
)
GRID_CSV_SCHEMA = _double_columns_ddl(CELL_COLUMNS)
GRID_CELLS_SCHEMA = f"zone string, cell_no int, {GRID_CSV_SCHEMA}"
BIDDING_ZONES_SCHEMA = "zone string, area_code string, neighbours string"
INTERCONNECTORS_SCHEMA = "line_id bigint, zone_a string, zone_b string, limit_mw double"
_HOURLY_VERSION_SCHEMA = "zone string, valid_time timestamp, ingest_ts timestamp"
ZONE_DEMAND_SCHEMA = f"{_HOURLY_VERSION_SCHEMA}, load_mw double, dispatchable_mw double"
GENERATION_HISTORY_SCHEMA = f"{_HOURLY_VERSION_SCHEMA}, actual_wind_mw double, actual_solar_mw double, installed_mw double"
POSTCODE_CSV_SCHEMA = "plz string, lat double, lng double"
POSTCODE_LINES_SCHEMA = f"line_no bigint, {POSTCODE_CSV_SCHEMA}"
