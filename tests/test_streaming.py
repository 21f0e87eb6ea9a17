"""Tests that streaming jobs match the batch SQL results, including after a mid-batch failure."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from lullcast.sources.landing import weather_landing
from lullcast.sources.tables import Tables
from lullcast.statements import build_statement
from lullcast.streaming.ingest import ForecastIngestJob
from lullcast.streaming.job import generation_stream, payload_stream, weather_stream
from lullcast.streaming.models import (
    ForecastVsActualJob,
    HourlyActualsJob,
    NationalWeatherJob,
)
from lullcast.streaming.monitors import FreshnessGapJob, LullAlertJob
from lullcast.warehouse.staging import stage_weather
from tests.awkward import generate_edge_case_tables, write_tables
from tests.samples import at, cell_hour, generation, reading, weather
from tests.support import Stop, assert_rows, assert_matches_sql, connect_duckdb_tables

STREAM_READERS = {
    "raw_weather": weather_stream,
    "raw_generation": generation_stream,
    "forecast_payloads": payload_stream,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
        ),
    )


def make_out_of_order_streams(tables, table_names, tmp_path):
    """Return a stream per table, with each pull's rows and duplicates split over three batches."""
    for name in table_names:
        getattr(tables, name).repartition(3).write.parquet(f"{tmp_path}/{name}")
    return [
        STREAM_READERS[name](tables.spark, f"{tmp_path}/{name}", max_files=1)
        for name in table_names
    ]


def run_with_batch_replay(job, streams, monkeypatch):
    """Fail the job after the second batch is written but before Spark commits it, then restart."""
    original_apply, applied_batch_ids = job.apply, []

    def apply_and_fail_once(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise Stop

    monkeypatch.setattr(job, "apply", apply_and_fail_once)
    with pytest.raises(Exception, match="Stop"):
        job.catch_up(*streams)
    job.catch_up(*streams)
    assert applied_batch_ids == [0, 1, 1, 2]


@pytest.mark.parametrize(
    ("job_class", "inputs", "result"),
    [
        (NationalWeatherJob, ["raw_weather"], "weather_national"),
        (HourlyActualsJob, ["raw_generation"], "hourly_actuals"),
        (ForecastVsActualJob, ["raw_weather", "raw_generation"], "forecast_vs_actual"),
        (FreshnessGapJob, ["raw_weather", "raw_generation"], "silences"),
    ],
)
def test_streaming_output_matches_batch(
    tables, tmp_path, monkeypatch, job_class, inputs, result
):
    job = job_class(tables.spark, f"{tmp_path}/job")
    run_with_batch_replay(
        job, make_out_of_order_streams(tables, inputs, tmp_path), monkeypatch
    )
    assert_matches_sql(
        job.read(), connect_duckdb_tables(tables.folder), build_statement(result)
    )


def test_ingest_deduplicates_pulls_across_batches(tables, tmp_path, monkeypatch):
    job = ForecastIngestJob(tables.spark, f"{tmp_path}/job", tables, str(tmp_path))
    run_with_batch_replay(
        job,
        make_out_of_order_streams(tables, ["forecast_payloads"], tmp_path),
        monkeypatch,
    )
    staged_df = stage_weather(job.read())
    assert_matches_sql(
        staged_df,
        connect_duckdb_tables(tables.folder),
        build_statement("forecast_ingest"),
    )


def test_alert_job_processes_new_landing_files_across_restarts(spark, tables, tmp_path):
    landing = weather_landing(spark, str(tmp_path))
    ingest_ts = col("ingest_ts")
    for start, end in ((0, 540), (540, 600), (600, 999)):
        landing.append(
            tables.raw_weather.filter((ingest_ts >= at(start)) & (ingest_ts < at(end)))
        )
        job = LullAlertJob(spark, f"{tmp_path}/job")
        job.catch_up(weather_stream(spark, landing.location.uri))
    assert_matches_sql(
        job.read(),
        connect_duckdb_tables(tables.folder),
        build_statement("alert_changes"),
    )


def test_alert_log_is_append_only(spark, tmp_path):
    def make_forecast(ingest_hour, wind, hours=24):
        return [
            cell_hour(48 + hour, ingest_hour, wind=wind, sun=0.0)
            for hour in range(hours)
        ]

    batches = [
        make_forecast(1, wind=40.0)
        + make_forecast(2, wind=5.0)
        + make_forecast(3, wind=5.0),
        make_forecast(4, wind=40.0, hours=19) + make_forecast(6, wind=40.0, hours=20),
        make_forecast(5, wind=40.0),
    ]
    job = LullAlertJob(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        job.apply(weather(spark, batches[batch_id]), batch_id)
    target_day = date(2026, 10, 3)
    expected = [(target_day, at(2), "raised"), (target_day, at(6), "withdrawn")]
    assert_rows(job.read(), "target_day ingest_ts change_kind", expected)


def test_streaming_join_does_not_checkpoint_batch_dataframe(
    spark, tmp_path, monkeypatch
):
    forecasts_df = weather(spark, [cell_hour(5), cell_hour(5)]).withColumn(
        "file", lit("file:/a")
    )
    monkeypatch.setattr(
        type(forecasts_df), "checkpoint", lambda _: pytest.fail("wrote a checkpoint")
    )
    job = ForecastVsActualJob(spark, str(tmp_path))
    job.apply(job.combine(forecasts_df, generation(spark, [reading(5)])), 0)
    assert_rows(job.read(), "total_wind_mw actual_wind_mw", [(4.0, 10.0)])
