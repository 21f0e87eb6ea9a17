"""Test column expressions on edge cases."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from lullcast.functions import clock, geo, stats, text
from tests.samples import MICROSECOND, at, make_dataframe
from tests.support import assert_rows


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def assert_column_function_results(
    spark, function, input_type: str, cases: dict
) -> None:
    input_df = make_dataframe(
        spark, f"value {input_type}", [(value,) for value in cases]
    )
    result_df = input_df.withColumn("result", function(col("value")))
    assert_rows(result_df, "value result", cases.items())


def test_lead_times_round_toward_negative_infinity(spark):
    lead_times = [
        timedelta(0),
        -MICROSECOND,
        timedelta(hours=-24),
        timedelta(hours=24) - MICROSECOND,
    ]
    schema = "valid_time timestamp, ingest_ts timestamp"
    result_df = make_dataframe(
        spark, schema, [(at(60) + lead, at(60)) for lead in lead_times]
    ).select(
        clock.lead_interval().alias("exact"),
        clock.lead_seconds().alias("seconds"),
        clock.lead_day().alias("day"),
    )
    assert_rows(
        result_df,
        "exact seconds day",
        zip(lead_times, [0, -1, -86400, 86399], [0, -1, -1, 0]),
    )


def test_forecast_times_are_parsed_strictly(spark):
    invalid = [
        "2026-02-30T00:00",
        "2026-10-20T24:00",
        "2026-10-20 00:00",
        "2026-10-20T00:00\n",
        "",
    ]
    cases = {"2026-10-20T06:30": utc(2026, 10, 20, 6, 30)} | dict.fromkeys(invalid)
    assert_column_function_results(spark, clock.parse_utc_minute, "string", cases)


def test_report_times_require_valid_utc_offset(spark):
    cases = {
        "2026-10-25T02:00:00+02:00": utc(2026, 10, 25, 0),
        "2026-10-25T02:00:00+01:00": utc(2026, 10, 25, 1),
        "2026-10-25T02:00:00-03:30": utc(2026, 10, 25, 5, 30),
        "2026-10-25T02:00:00": None,
        "2026-10-25T02:00:00+25:00": None,
        None: None,
    }
    assert_column_function_results(spark, clock.parse_offset_time, "string", cases)


def test_market_days_handle_dst_transition(spark):
    midnights = {
        date(2026, 10, 25): utc(2026, 10, 24, 22),
        date(2026, 10, 26): utc(2026, 10, 25, 23),
    }
    assert_column_function_results(spark, clock.market_instant, "date", midnights)
    market_dates = {
        utc(2026, 10, 24, 22): date(2026, 10, 25),
        utc(2026, 10, 25, 22): date(2026, 10, 25),
    }
    assert_column_function_results(spark, clock.market_date, "timestamp", market_dates)


def test_slugs_use_utc_and_truncate_to_seconds(spark):
    assert_column_function_results(
        spark, clock.slug, "timestamp", {at(6) - MICROSECOND: "2026-10-01T05-59-59Z"}
    )
    assert_column_function_results(
        spark,
        clock.parse_slug,
        "string",
        {"2026-10-01T06-00-00Z": at(6), "latest": None},
    )


def test_parse_number_accepts_only_finite_dot_decimal_values(spark):
    valid = {"0": 0.0, " 7.5\n": 7.5, "\N{NO-BREAK SPACE}-.5": -0.5, "+1e3": 1000.0}
    invalid = [
        "",
        " ",
        "1,5",
        "5N",
        "1d",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1 2",
        "1-2",
        "e",
    ]
    assert_column_function_results(
        spark, text.parse_number, "string", valid | dict.fromkeys(invalid)
    )


def test_postcodes_are_zero_padded_but_never_truncated(spark):
    cases = {"1067": "01067", "123456": "123456", "555 ": "0555 ", None: None}
    assert_column_function_results(spark, text.pad_postcode, "string", cases)


def test_coordinates_are_formatted_without_scientific_notation(spark):
    cases = {
        46.0: "46.0",
        -9.5: "-9.5",
        0.1: "0.1",
        0.00025: "0.00025",
        1.5e7: "15000000.0",
    }
    assert_column_function_results(spark, text.plain_decimal, "double", cases)


def test_list_parsing_trims_whitespace_and_drops_empty_entries(spark):
    assert text.parse_list(" DE, fr,,") == ["DE", "fr"]
    assert_column_function_results(
        spark, text.list_entries, "string", {" DE,\tfr,,": ["DE", "fr"], "": []}
    )


def test_cell_centre_rounds_ties_toward_positive_infinity(spark):
    cases = {
        47.25: 47.5,
        47.75: 48.0,
        47.24999: 47.0,
        -0.25: 0.0,
        -0.75: -0.5,
        1e300: 1e300,
    }
    assert_column_function_results(spark, geo.cell_centre, "double", cases)


def test_great_circle_distance_wraps_across_date_line(spark):
    def distance_from_reference_km(lon):
        return geo.great_circle_km(lit(0.0), lit(179.5), lit(0.0), lon)

    assert_column_function_results(
        spark,
        distance_from_reference_km,
        "double",
        {-179.5: 111.194927, -0.5: 20015.0868},
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 6), (2, 4), (3, 2)], -1.0),
        ([(1, 1), (2, 2)], None),
        ([(1, 5), (2, 5), (3, 5)], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, pairs, expected):
    r = stats.correlation(col("x"), col("y")).alias("r")
    assert_rows(
        make_dataframe(spark, "x double, y double", pairs).agg(r), "r", [(expected,)]
    )
