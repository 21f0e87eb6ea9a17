"""Tests for forecast and generation validation and ingestion. Invalid inputs are synthetic."""

from datetime import UTC, date, datetime

import pytest

from lullcast import schemas
from lullcast.ingest.forecasts import ingest_forecasts, validate_payloads
from lullcast.ingest.generation import ingest_generation, summarize_rejections
from lullcast.ingest.report import IngestReport
from lullcast.ingest.requests import (
    DayWindow,
    build_backfill_plan,
    build_forecast_requests,
    compute_generation_windows,
)
from lullcast.quality.coverage import compute_pull_totals
from lullcast.sources.files import Location
from lullcast.sources.json_files import read_forecast_documents
from lullcast.sources.landing import generation_landing, weather_landing
from tests.samples import (
    SOLAR,
    at,
    make_payload_body,
    make_dataframe,
    generation,
    location,
    reading,
)
from tests.support import assert_rows, stop_at

T0, T1 = "2026-10-01T00:00", "2026-10-01T01:00"
VALID_LOCATION = location(T0, T1, wind_speed_10m=[1, 2.5])


@pytest.fixture
def grid(spark):
    cells = [
        ("DE", 1, 46.0, -9.5, 3.0, 4.0),
        ("DE", 0, 50.5, 8.0, 1.0, 2.0),
        ("FR", 0, 1, 1, 0, 0),
    ]
    return make_dataframe(spark, schemas.GRID_CELLS_SCHEMA, cells)


@pytest.fixture
def zones(spark):
    return make_dataframe(
        spark, schemas.BIDDING_ZONES_SCHEMA, [("DE", "DE_LU", None), ("FR", "FR", None)]
    )


def make_payloads(spark, *rows):
    return make_dataframe(spark, schemas.FORECAST_PAYLOADS_SCHEMA, rows)


def test_validation_assigns_first_matching_verdict(spark, grid):
    ragged = location(T0, wind_speed_80m=[1, 2])
    bad_time = location("2026-13-01T00:00")
    bodies_by_verdict = {
        "bad_json": [
            *(None, "", "null", "[1]", "[[]]", '{"error": true}', "[{'hourly': {}}]"),
            make_payload_body(VALID_LOCATION)[1:-1],
            make_payload_body(VALID_LOCATION)[:-9],
            make_payload_body(VALID_LOCATION, VALID_LOCATION) + " x",
            make_payload_body(VALID_LOCATION) + "," + make_payload_body(VALID_LOCATION),
            make_payload_body({}, {"hourly": []}),
            make_payload_body({}, location(T0, 5)),
            make_payload_body({"hourly": {"time": T0}}),
            *(
                make_payload_body(location(T0, wind_speed_10m=v))
                for v in (1, ["1"], [True], [float("nan")])
            ),
        ],
        "empty": [" [ ] "],
        "no_series": [
            make_payload_body(ragged, {}),
            make_payload_body(None),
            make_payload_body({"hourly": {"time": None}}),
        ],
        "ragged": [
            make_payload_body(bad_time, ragged),
            make_payload_body(location(T0, direct_radiation=[])),
        ],
        "bad_time": [
            make_payload_body(VALID_LOCATION, VALID_LOCATION, bad_time),
            make_payload_body(location(None)),
        ],
        "short": [make_payload_body(VALID_LOCATION)],
        "long": [make_payload_body(VALID_LOCATION, VALID_LOCATION, VALID_LOCATION)],
        "ok": [
            make_payload_body(
                location(T0, wind_speed_10m=None, rain="heavy"), location()
            )
        ],
    }
    cases = [
        (verdict, body)
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    ]
    rows = [(pull_id, "DE", at(0), body) for pull_id, (_, body) in enumerate(cases)]
    counts = {"short": (1, 2), "long": (3, 6), "ok": (2, 1)}
    assert_rows(
        validate_payloads(
            make_payloads(spark, *rows, *rows, (-1, "de", at(0), None)), grid
        ),
        "pull_id cells verdict locations time_entries",
        [(-1, 0, "unknown_zone", None, None)]
        + [
            (n, 2, verdict, *counts.get(verdict, (None, None)))
            for n, (verdict, _) in enumerate(cases)
        ],
    )


def test_locations_join_to_cells_by_position(spark, grid, tmp_path):
    payloads = make_payloads(
        spark,
        (
            1,
            "DE",
            at(5),
            make_payload_body(
                VALID_LOCATION, location(T1, direct_radiation=[7]), VALID_LOCATION
            ),
        ),
        (2, "DE", at(6), make_payload_body(location(T0, wind_speed_10m=[None]))),
        (3, "DE", at(7), "[]"),
        (4, "FR", at(8), make_payload_body(VALID_LOCATION)),
    )
    report = ingest_forecasts(
        payloads.union(payloads), grid, str(tmp_path), zones=["DE"]
    )
    landing = weather_landing(spark, str(tmp_path))
    assert report == IngestReport("weather_forecast", 4, 2, 1, pulls_mismatched=2)
    assert_rows(
        landing.read(),
        "ingest_ts valid_time lat solar_mw wind_speed_10m direct_radiation",
        [
            (at(5), at(0), 50.5, 2.0, 1.0, None),
            (at(5), at(1), 50.5, 2.0, 2.5, None),
            (at(5), at(1), 46.0, 4.0, None, 7.0),
            (at(6), at(0), 50.5, 2.0, None, None),
        ],
    )
    totals = compute_pull_totals(landing.read())
    assert_rows(
        totals, "row_count cells last_valid_time", [(3, 2, at(1)), (1, 1, at(0))]
    )
    assert_rows(landing.pulls.read(), "pull_id cells locations", [(1, 2, 3), (2, 2, 1)])
    assert_rows(landing.rejected.read(), "pull_id body reason", [(3, "[]", "empty")])


def test_rejected_pull_is_ingested_after_zone_is_added_to_grid(spark, grid, tmp_path):
    payloads = make_payloads(spark, (1, "FR", at(0), make_payload_body(VALID_LOCATION)))
    root = str(tmp_path)
    assert ingest_forecasts(payloads, grid.filter("zone = 'DE'"), root).refused
    assert not weather_landing(spark, root).location.exists()
    assert ingest_forecasts(payloads, grid, root).rows_written == 2
    rerun_report = ingest_forecasts(payloads, grid, root)
    assert (rerun_report.rows_written, rerun_report.refused) == (0, False)
    empty_series_payloads = make_payloads(
        spark, (2, "FR", at(1), make_payload_body(location()))
    )
    assert ingest_forecasts(empty_series_payloads, grid, root).refused


def test_run_is_refused_when_only_new_pull_is_invalid(spark, grid, tmp_path):
    def is_refused(*pulls) -> bool:
        return ingest_forecasts(
            make_payloads(spark, *pulls), grid, str(tmp_path)
        ).refused

    first_valid, second_valid = (
        (day, "DE", at(24 * day), make_payload_body(VALID_LOCATION)) for day in (1, 3)
    )
    invalid = (2, "DE", at(48), '{"error": true}')
    runs = [
        [],
        [first_valid],
        *[[first_valid, invalid]] * 2,
        *[[first_valid, invalid, second_valid]] * 2,
    ]
    assert [is_refused(*pulls) for pulls in runs] == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("moves_done", [0, 2, 4])
def test_retry_after_interruption_ingests_each_pull_exactly_once(
    spark, grid, tmp_path, moves_done
):
    body = make_payload_body(VALID_LOCATION)
    payloads = make_payloads(
        spark, (1, "DE", at(0), body), (2, "FR", at(0), body), (3, "DE", at(1), None)
    )
    with stop_at(Location, "move_to", after=moves_done):
        ingest_forecasts(payloads, grid, str(tmp_path))
    assert not ingest_forecasts(payloads, grid, str(tmp_path)).refused
    landing = weather_landing(spark, str(tmp_path))
    expected = [(zone, at(hour)) for zone in ("DE", "FR") for hour in (0, 1)]
    assert_rows(landing.read(), "zone valid_time", expected)
    assert_rows(landing.rejected.read(), "pull_id", [(3,)])


def test_saved_responses_are_read_as_payloads(spark, tmp_path):
    (tmp_path / "zone=01").mkdir()
    (tmp_path / "zone=01/2026-10-01T06-00-00Z.json").write_text("[\n]")
    (tmp_path / "zone=01/notes.txt").write_text("not a pull")
    documents = read_forecast_documents(spark, str(tmp_path))
    assert_rows(documents, "zone pulled_at body", [("01", at(6), "[\n]")])


def test_requests_list_coordinates_in_cell_order(grid):
    assert_rows(
        build_forecast_requests(grid),
        "zone cells latitudes longitudes forecast_days time_zone",
        [
            ("DE", 2, "50.5,46.0", "8.0,-9.5", 16, "GMT"),
            ("FR", 1, "1.0", "1.0", 16, "GMT"),
        ],
    )


def report_row(
    local_time,
    production_type="Solar",
    direction="Actual Aggregated",
    mw=1.0,
    zone="DE",
):
    """Build a generation report row for the pull covering the 25-hour day when DST ends."""
    return (
        zone,
        datetime(2026, 10, 26, 5, tzinfo=UTC),
        local_time,
        production_type,
        direction,
        mw,
    )


def test_reports_are_pivoted_and_rejected_rows_are_quarantined(spark, zones, tmp_path):
    summer_time = "2026-10-25T02:00:00+02:00"
    winter_time = "2026-10-25T02:00:00+01:00"
    rows = [
        *(report_row(summer_time, mw=mw) for mw in (3.0, None, 5.0)),
        report_row(summer_time, "Tidal.Wave", "", 6.0),
        report_row(winter_time, "SOLAR", mw=7.0),
        report_row(winter_time, None, ""),
        report_row(winter_time, zone="de"),
        report_row("2026-10-25T02:00:00"),
        report_row("2026-10-26T00:00:00+01:00"),
    ]
    reports = make_dataframe(spark, schemas.GENERATION_REPORTS_SCHEMA, rows)
    root = str(tmp_path)
    assert ingest_generation(reports, zones, root) == IngestReport(
        "generation", 2, 1, 1
    )
    assert ingest_generation(reports, zones, root) == IngestReport(
        "generation", 0, 0, 1
    )

    landing = generation_landing(spark, root)
    raw_df = spark.read.parquet(landing.location.uri)
    actual_df = raw_df.select("valid_time", SOLAR, "`Tidal.Wave`").toDF(
        "time", "solar", "tidal"
    )
    assert_rows(
        actual_df, "time solar tidal", [(at(576), 5.0, 6.0), (at(577), None, None)]
    )
    reasons = ["empty_header", "unknown_zone", "bad_time", "outside_window"]
    assert_rows(landing.rejected.read(), "reason", zip(reasons))
    assert_rows(
        summarize_rejections(reports, zones),
        "reason row_count",
        [(reason, 1) for reason in reasons],
    )


@pytest.mark.parametrize(
    ("window", "rows"), [(DayWindow.ELAPSED, 0), (DayWindow.CALENDAR, 1)]
)
def test_only_calendar_window_includes_first_hour_of_25_hour_day(
    spark, zones, tmp_path, window, rows
):
    reports = make_dataframe(
        spark,
        schemas.GENERATION_REPORTS_SCHEMA,
        [report_row("2026-10-25T00:00:00+02:00")],
    )
    report = ingest_generation(reports, zones, str(tmp_path), window=window)
    assert (report.rows_written, report.refused) == (rows, rows == 0)


def test_all_headers_are_ingested_without_case_collisions(spark, zones, tmp_path):
    time = "2026-10-25T12:00:00+01:00"
    root = str(tmp_path)
    headers = [f"Junk {number}" for number in range(150)] + ["Marine", "marine", "zone"]
    first_batch = [
        report_row(time, header, "", float(mw)) for mw, header in enumerate(headers)
    ]
    for rows in (first_batch, [report_row(time, "MARINE", "", 153.0, zone="FR")]):
        ingest_generation(
            make_dataframe(spark, schemas.GENERATION_REPORTS_SCHEMA, rows), zones, root
        )
    landing = generation_landing(spark, root)
    raw_df = spark.read.parquet(landing.location.uri, mergeSchema=True).drop(
        *schemas.STAMP_COLUMNS
    )
    column_by_mw = {
        mw: name for row in raw_df.collect() for name, mw in row.asDict().items()
    }
    assert [column_by_mw[mw].partition("~")[0] for mw in range(154)] == [
        *headers,
        "MARINE",
    ]
    assert column_by_mw[150] == "Marine" and landing.rejected.read() is None


def test_elapsed_and_calendar_windows_differ_at_dst_start(spark, zones):
    def make_march_timestamp(day, hour):
        return datetime(2026, 3, day, hour, tzinfo=UTC)

    rows = [
        ("DE", make_march_timestamp(30, 4), "2026-03-28T23:30:00+01:00"),
        ("XX", make_march_timestamp(30, 22), None),
    ]
    assert_rows(
        compute_generation_windows(
            make_dataframe(spark, schemas.GENERATION_REPORTS_SCHEMA, rows), zones
        ),
        "area_code elapsed_start calendar_start window_end elapsed_rows calendar_rows",
        [
            (
                "DE_LU",
                make_march_timestamp(28, 22),
                make_march_timestamp(28, 23),
                make_march_timestamp(29, 22),
                1,
                0,
            ),
            (
                None,
                make_march_timestamp(29, 22),
                make_march_timestamp(29, 22),
                make_march_timestamp(30, 22),
                0,
                0,
            ),
        ],
    )


def test_backfill_plan_includes_incomplete_and_missing_days(spark, zones):
    rows = [reading(hour) for hour in range(575, 599)] + [reading(900, zone="XX")]
    rows += [reading(hour, zone="FR") for hour in range(599, 623)]
    assert_rows(
        build_backfill_plan(generation(spark, rows), zones),
        "zone local_day expected_hours covered_hours",
        [("DE", date(2026, 10, 25), 25, 24), ("DE", date(2026, 10, 26), 24, 0)],
    )
