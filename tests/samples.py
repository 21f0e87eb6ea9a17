"""Builders for small input DataFrames. All values are synthetic test data."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lullcast import schemas
from lullcast.warehouse.staging import stage_generation

START = datetime(2026, 10, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
ONSHORE = "Wind Onshore - Actual Aggregated"
OFFSHORE = "Wind Offshore - Actual Aggregated"
SOLAR = "Solar - Actual Aggregated"


def at(hours: float | datetime | None) -> datetime | None:
    """Return `START` plus the given hours, passing datetimes and None through unchanged."""
    return START + timedelta(hours=hours) if isinstance(hours, int | float) else hours


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples of all columns or dicts with a subset of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from rows in either format accepted by `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def cell_hour(hour, pulled=0, zone="DE", wind=20.0, sun=100.0, **others) -> dict:
    """Build a landed weather row, using `wind` for all wind speeds and `sun` for all radiation."""
    return {
        **_make_common_fields(zone, hour, pulled),
        **{"lat": 50.0, "lon": 8.0, "wind_mw": 2.0, "solar_mw": 2.0},
        **dict.fromkeys(schemas.WIND_SPEED_COLUMNS, wind),
        **dict.fromkeys(schemas.RADIATION_COLUMNS, sun),
        **others,
    }


def reading(hour, pulled=48, zone="DE", onshore=10.0, offshore=None, solar=5.0) -> dict:
    """Build a landed generation row."""
    return {
        **_make_common_fields(zone, hour, pulled),
        ONSHORE: onshore,
        OFFSHORE: offshore,
        SOLAR: solar,
    }


def weather(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a landed weather DataFrame from `cell_hour` rows."""
    return make_dataframe(spark, schemas.LANDED_WEATHER_SCHEMA, rows)


def landed_generation(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a landed generation DataFrame from `reading` rows."""
    return make_dataframe(spark, schemas.LANDED_GENERATION_SCHEMA, rows)


def generation(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a staged generation DataFrame from `reading` rows."""
    return stage_generation(landed_generation(spark, rows))


def factors(
    spark: SparkSession, factors_by_zone: dict[str, Iterable[float | None]]
) -> DataFrame:
    """Build hourly capacity factors for 100 MW wind-only zones; None marks an unreported hour."""
    schema = (
        "zone string, hour_start timestamp, mean_wind_mw double, mean_solar_mw double, "
        "wind_factor double, solar_factor double, capacity_factor double, is_low boolean, "
        "installed_mw double"
    )
    rows = [
        (zone, at(hour), factor * 100, 0.0, factor, None, factor, factor < 0.1, 100.0)
        for zone, values in factors_by_zone.items()
        for hour, factor in enumerate(values)
        if factor is not None
    ]
    return make_dataframe(spark, schema, rows)


def location(*times, **series) -> dict:
    """Build one location entry for a forecast payload."""
    return {"latitude": 1.0, "hourly": {"time": list(times), **series}}


def make_payload_body(*locations) -> str:
    """Serialize locations as the JSON body of a forecast payload."""
    return json.dumps(locations)


def unit_xml(
    tag="EinheitSolar", status="35", kw="1000", lat=None, lon=None, plz=None
) -> str:
    """Build an XML register record, omitting fields that are None."""
    fields = {
        "EinheitBetriebsstatus": status,
        "Nettonennleistung": kw,
        "Breitengrad": lat,
        "Laengengrad": lon,
        "Postleitzahl": plz,
    }
    non_null_fields = (
        (name, text) for name, text in fields.items() if text is not None
    )
    inner_xml = "".join(f"<{name}>{text}</{name}>" for name, text in non_null_fields)
    return f"<{tag}>{inner_xml}</{tag}>"


def _make_common_fields(zone: str, hour, pulled) -> dict:
    ingest_ts = at(pulled)
    return {
        "zone": zone,
        "valid_time": at(hour),
        "ingest_ts": ingest_ts,
        "ingest_date": ingest_ts.date(),
    }
