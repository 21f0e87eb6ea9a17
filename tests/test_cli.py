"""End-to-end CLI tests covering input files, outputs and exit codes."""

import re
from datetime import timedelta

import duckdb
import pytest

from lullcast.cli import main
from lullcast.register.load import CurrentUnitsTable
from lullcast.sources.csv_files import read_grid
from lullcast.sources.landing import generation_landing
from lullcast.sources.stored import StoredTable
from lullcast.sources.tables import Tables
from lullcast.streaming.models import NationalWeatherJob
from lullcast.warehouse.store import Warehouse
from tests.awkward import write_tables
from tests.samples import (
    at,
    make_payload_body,
    landed_generation,
    location,
    reading,
    unit_xml,
)
from tests.support import assert_rows, data_folder, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands "~" to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_register_to_forecast_pipeline_end_to_end(spark, tmp_path, run):
    record = unit_xml("EinheitWind", kw="2500", plz="1067")
    (tmp_path / "EinheitenWind.xml").write_text(
        f"<All>{record}</All>", encoding="utf-16"
    )
    (tmp_path / "codes.csv").write_text("code,north,east\n01067,51.06,13.72\n")
    assert (
        run("load-register --xml-dir ~ --postcodes ~/codes.csv --out ~/register") == 0
    )
    assert run("build-grid --units ~/register --out ~/grids/zone=DE") == 0
    grid_df = read_grid(spark, f"{tmp_path}/grids/zone=DE", "DE")
    assert_rows(grid_df, "lat lon wind_mw", [(51.0, 13.5, 2.5)])
    assert run("build-grid --units ~/register --out ~/grids/zone=DE") == 0
    assert run("load-grids --grids ~/grids --out ~/grid") == 0
    assert_rows(
        StoredTable(spark, f"{tmp_path}/grid").read(), "zone cell_position", [("DE", 0)]
    )

    (tmp_path / "saved/zone=DE").mkdir(parents=True)
    body = make_payload_body(
        location("2026-10-01T09:00", wind_speed_120m=[45], shortwave_radiation=[0])
    )
    (tmp_path / "saved/zone=DE/2026-10-01T06-00-00Z.json").write_text(body)
    assert (
        run("ingest-forecasts --documents ~/saved --grids ~/grids --landing ~/landing")
        == 0
    )
    assert run("report --name power_forecast --tables ~/landing --out ~/power") == 0
    power_df = spark.read.parquet(f"{tmp_path}/power")
    assert_rows(power_df, "zone valid_time capacity_factor", [("DE", at(9), 1.0)])
    assert run("stream --job weather-national --landing ~/landing --out ~/live") == 0
    assert_rows(
        NationalWeatherJob(spark, f"{tmp_path}/live").read(), "total_wind_mw", [(2.5,)]
    )


def test_failed_quality_and_freshness_checks_exit_nonzero(spark, tmp_path, run):
    source_args = f"--tables {data_folder('sf0.01')} --zones DE,FR"
    storage_args = "--landing ~/landing --warehouse ~/warehouse"
    assert run("freshness --landing ~/landing") == 1
    assert run(f"daily {source_args} {storage_args} --accepted-zones DE,FR") == 0
    assert run(f"test {storage_args}") == 1
    assert run("compact --landing ~/landing --dataset generation") == 0
    assert run(f"refresh {storage_args} --first-day 2026-10-27") == 0
    assert run(f"test {storage_args} --accepted-zones DE,FR") == 0

    landing_tables = Tables(spark, f"{tmp_path}/landing")
    sources = (landing_tables.raw_weather, landing_tables.raw_generation)
    (stalest_source_ts,) = min(
        max(collect_sorted_rows(source, "ingest_ts")) for source in sources
    )
    for age_hours, exit_code in ((50, 0), (51, 1)):
        as_of = stalest_source_ts + timedelta(hours=age_hours)
        assert (
            run(f"freshness --landing ~/landing --as-of {as_of.isoformat()}")
            == exit_code
        )


def test_merges_are_idempotent(spark, tmp_path, run):
    record = unit_xml("EinheitWind", lat="50", lon="8")
    tables = {
        "register_records": [(1, 1, "EinheitenWind.xml", record)],
        "register_updates": [(1, 2, at(0), record)],
    }
    write_tables(tmp_path / "tables", tables)
    generation_landing(spark, str(tmp_path)).append(
        landed_generation(spark, [reading(0)])
    )
    for _ in range(2):
        assert run("merge-register --tables ~/tables --out ~/units") == 0
        assert run("merge-generation --landing ~ --warehouse ~") == 0
    assert_rows(
        CurrentUnitsTable(spark, f"{tmp_path}/units").read(), "unit_id", [(1,), (2,)]
    )
    assert_rows(
        Warehouse(spark, str(tmp_path)).current_generation.read(), "solar_mw", [(5.0,)]
    )


def test_rejected_write_and_unknown_report_exit_nonzero(tmp_path, run, capsys):
    write_tables(tmp_path / "tables", {"generation_reports": [("XX", at(0))]})
    assert (
        run("ingest-generation --tables ~/tables --landing ~/landing --window calendar")
        == 1
    )
    assert (
        run("load-register --xml-dir ~/tables --postcodes ~/none.csv --out ~/units")
        == 1
    )
    assert run("report --name unheard_of --tables ~/tables") == 1
    assert "lull_events" in capsys.readouterr().out


def test_new_register_export_propagates_to_daily_job_and_external_readers(
    spark, tmp_path, run
):
    def write_register_export(filename: str, tag: str, kw: str) -> None:
        (tmp_path / kw).mkdir()
        (tmp_path / kw / filename).write_text(
            f"<All>{unit_xml(tag, kw=kw, lat='50', lon='8')}</All>"
        )

    def write_forecast_payload(hour: int) -> None:
        body = make_payload_body(*[location("2026-10-01T05:00")] * 2)
        (tmp_path / f"saved/zone=DE/2026-10-01T0{hour}-00-00Z.json").write_text(body)

    for folder in ("saved/zone=DE", "grids/zone=DE"):
        (tmp_path / folder).mkdir(parents=True)
    grid_csv = "lat,lon,wind_mw,solar_mw\n60,8,1,1\n50,8,1,1\n"
    (tmp_path / "grids/zone=DE/grid.csv").write_text(grid_csv)
    (tmp_path / "codes.csv").write_text("code,north,east\n")
    report = (
        "DE",
        at(30),
        "2026-10-01T07:00:00+02:00",
        "Solar",
        "Actual Aggregated",
        7.0,
    )
    tables = {"generation_reports": [report], "bidding_zones": [("DE", "DE_LU")]}
    write_tables(tmp_path / "tables", tables)
    write_register_export("EinheitenSolar_1.xml", "EinheitSolar", "4000")
    write_register_export("EinheitenWind.xml", "EinheitWind", "5000")
    storage_args = "--landing ~/landing --warehouse ~/warehouse"
    path_args = f"--documents ~/saved --grids ~/grids {storage_args}"

    write_forecast_payload(1)
    assert (
        run(f"refresh-grids --xml-dir ~/4000 --postcodes ~/codes.csv {path_args}") == 1
    )
    assert not (tmp_path / "warehouse").exists()
    assert run(f"daily --tables ~/tables {path_args}") == 0
    write_forecast_payload(2)
    assert (
        run(f"refresh-grids --xml-dir ~/5000 --postcodes ~/codes.csv {path_args}") == 0
    )
    write_forecast_payload(3)
    assert run(f"daily --tables ~/tables {path_args}") == 0
    assert run(f"publish --xml-dir ~/5000 --postcodes ~/codes.csv {storage_args}") == 0
    (tmp_path / "pulls.csv").write_text(
        "source_name,zone,ingest_ts,reason\nraw_weather,DE,2026-10-01T02:00:00Z,by hand\n"
    )

    def query_duckdb(columns: str, pattern: str) -> list[tuple]:
        return duckdb.sql(f"select {columns} from '{tmp_path}/{pattern}'").fetchall()

    wind_capacity_query = "total_wind_mw", "warehouse/forecast_vs_actual/**/*.parquet"
    assert sorted(query_duckdb(*wind_capacity_query)) == [(2,), (5,), (5,)]
    assert query_duckdb("lat, wind_mw", "grids/**/*.csv") == [(60, 0), (50, 5)]
    assert query_duckdb("capacity_mw", "warehouse/register/units/**/*.parquet") == [
        (5,)
    ]
    assert query_duckdb("lat, wind_mw", "warehouse/capacity_grid/**/*.csv") == [(50, 5)]
    assert run(f"withdraw --pulls ~/pulls.csv --tables ~/tables {storage_args}") == 0
    assert sorted(query_duckdb(*wind_capacity_query)) == [(2,), (5,)]


def test_freshness_reports_every_stale_zone(spark, tmp_path, run, capsys):
    zones = [f"zone{i}" for i in range(210)]
    stale_df = landed_generation(spark, [reading(0, zone=zone) for zone in zones])
    generation_landing(spark, f"{tmp_path}/landing").append(stale_df)
    assert (
        run(f"freshness --landing ~/landing --as-of {at(999).isoformat()} --out ~/ages")
        == 1
    )
    assert set(re.findall(r"zone\d+", capsys.readouterr().out)) == set(zones)
    assert spark.read.parquet(f"{tmp_path}/ages").count() == len(zones) + 2
