"""Tests for multi-step pipelines: full runs, failure recovery and idempotent reruns."""

from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lullcast import schemas
from lullcast.plans import compaction, daily
from lullcast.plans.build import build_tables, build_warehouse, summarize_models
from lullcast.plans.refresh import refresh_from_landing, refresh_warehouse
from lullcast.plans.withdrawal import (
    WITHDRAWN_PULLS_SCHEMA,
    find_failing_pulls,
    withdraw_pulls,
)
from lullcast.quality.coverage import compute_folder_totals
from lullcast.sources.files import Location
from lullcast.sources.landing import (
    EmptyWriteError,
    generation_landing,
    weather_landing,
)
from lullcast.sources.swap import FolderSwap
from lullcast.sources.tables import Tables
from lullcast.streaming.job import weather_stream
from lullcast.streaming.models import NationalWeatherJob
from lullcast.warehouse.store import Warehouse
from tests.awkward import write_tables
from tests.samples import (
    make_arrow_table,
    at,
    cell_hour,
    make_payload_body,
    make_dataframe,
    generation,
    landed_generation,
    location,
    reading,
    weather,
)
from tests.support import assert_rows, read_parquet_bytes, collect_sorted_rows, stop_at


@pytest.fixture
def roots(spark, tmp_path):
    """Return a landing root with one forecast and its actual, and an unused warehouse root."""
    landing_root = f"{tmp_path}/landing"
    weather_landing(spark, landing_root).append(weather(spark, [cell_hour(5)]))
    generation_df = landed_generation(spark, [reading(5, pulled=24)])
    generation_landing(spark, landing_root).append(generation_df)
    return landing_root, f"{tmp_path}/warehouse"


@pytest.fixture
def pulled(spark, tmp_path):
    tables = {
        "forecast_payloads": [
            (1, "DE", at(2), make_payload_body(location("2026-10-01T05:00")))
        ],
        "generation_reports": [
            (
                "DE",
                at(30),
                "2026-10-01T07:00:00+02:00",
                "Wind Onshore",
                "Actual Aggregated",
                77.0,
            )
        ],
        "grid_cells": [("DE", 0, 50.0, 8.0, 1.0, 1.0)],
        "bidding_zones": [("DE", "DE_LU")],
    }
    return Tables(spark, write_tables(tmp_path / "pulled", tables))


def test_failed_build_skips_join_and_can_be_rerun(spark, roots):
    with stop_at(FolderSwap, "commit"):
        build_warehouse(spark, *roots)
    assert not Warehouse(spark, roots[1]).forecast_vs_actual.exists()
    build_warehouse(spark, *roots)
    models = build_warehouse(spark, *roots)
    summary_df = summarize_models(models)
    assert_rows(summary_df, "model row_count pulls", [(name, 1, 1) for name in models])
    result_df = spark.sql(
        "select * from forecast_vs_actual where lead_time = interval 5 hours"
    )
    assert_rows(result_df, "lead_seconds", [(18000,)])
    assert all(
        "/landing/" in file for file in spark.table("staging_weather").inputFiles()
    )


def test_daily_job_is_idempotent_after_interruption(pulled, roots):
    with stop_at(FolderSwap, "commit", after=2):
        daily.run_daily(pulled, *roots)
    run = daily.run_daily(pulled, *roots, accepted_zones=["FR"])
    assert (run.weather.rows_written, run.generation.rows_written) == (0, 0)
    assert Counter(result.passed for result in run.test_results) == {True: 17, False: 2}
    assert not run.succeeded
    joined_df = run.models["forecast_vs_actual"]
    assert_rows(joined_df, "ingest_ts actual_wind_mw", [(at(0), 77.0), (at(2), 77.0)])


def test_ingest_retries_three_times_then_blocks_downstream_steps(pulled, monkeypatch):
    mock_steps = Mock()
    mock_steps.ingest_forecasts.side_effect = [OSError, OSError, OSError, Mock()]
    mock_steps.ingest_generation.side_effect = OSError
    for step in ("ingest_forecasts", "ingest_generation", "build_warehouse"):
        monkeypatch.setattr(daily, step, getattr(mock_steps, step))
    with pytest.raises(OSError):
        daily.run_daily(pulled, "unused", "unused", retry_delay_seconds=0)
    called_steps = [name for name, _, _ in mock_steps.mock_calls if "." not in name]
    assert called_steps == ["ingest_forecasts"] * 4 + ["ingest_generation"] * 4


@pytest.mark.parametrize("commits_done", [1, 3])
def test_incremental_refresh_handles_interruptions_and_replays(
    spark, roots, commits_done
):
    build_warehouse(spark, *roots)
    root = roots[1]
    forecasts_df = weather(
        spark, [cell_hour(5), cell_hour(5, pulled=1), cell_hour(400, pulled=1)]
    )
    revision_df = generation(spark, [reading(5, pulled=48, onshore=11.0)])
    with stop_at(FolderSwap, "commit", after=commits_done):
        refresh_warehouse(forecasts_df, revision_df, root)
    assert len(refresh_warehouse(forecasts_df, revision_df, root)) == 2
    assert not refresh_warehouse(forecasts_df, revision_df, root)
    late_rows = [
        reading(5, pulled=30, onshore=-1.0),
        reading(400, pulled=430, onshore=12.0),
    ]
    refresh_warehouse(weather(spark, []), generation(spark, late_rows), root)
    assert_rows(
        Warehouse(spark, root).forecast_vs_actual.read(),
        "valid_time ingest_ts total_wind_mw actual_wind_mw",
        [
            (at(5), at(0), 2.0, 11.0),
            (at(5), at(1), 2.0, 11.0),
            (at(400), at(1), 2.0, 12.0),
        ],
    )


@pytest.fixture
def fragmented(spark, tmp_path):
    """Create two landing partitions of four files each; one batch has an undeclared column."""
    landing = weather_landing(spark, str(tmp_path))
    df = weather(spark, [cell_hour(None, zone="01"), *[cell_hour(1)] * 50])
    for batch_df in (df, df, df, df.withColumn("rain", lit(0.5))):
        landing.append(batch_df)
    return landing


def get_input_files(landing) -> set[str]:
    return set(landing.read().inputFiles())


def write_external_parquet(landing, name: str, ingest_hour: float) -> None:
    row = {
        "valid_time": [at(1)],
        "ingest_ts": [at(ingest_hour)],
        "wind_mw": [2.0],
        "solar_mw": [2.0],
    }
    pq.write_table(
        pa.table(row), f"{landing.location.uri}/zone=DE/ingest_date=2026-10-01/{name}"
    )


def test_compaction_preserves_all_rows_and_columns(spark, fragmented, tmp_path):
    rows = collect_sorted_rows(fragmented.read())
    old_files = read_parquet_bytes(tmp_path)
    with stop_at(FolderSwap, "commit"):
        compaction.compact(fragmented)
    assert read_parquet_bytes(tmp_path) == old_files

    assert compaction.compact(fragmented) == compaction.CompactionStats(2, 204, 8, 2)
    assert len(read_parquet_bytes(tmp_path / "openmeteo/weather_forecast")) == 2
    assert collect_sorted_rows(fragmented.read()) == rows
    assert_rows(
        compute_folder_totals(fragmented.read()),
        "zone row_count distinct_rows wind_speed_120m_sum file_count",
        [("01", 4, 1, 80.0, 1), ("DE", 200, 1, 4000.0, 1)],
    )
    assert spark.read.parquet(fragmented.location.uri).filter("rain > 0").count() == 51
    assert set(old_files.values()) < set(read_parquet_bytes(tmp_path).values())


@pytest.mark.parametrize("moves_done", [2, 3, 5, 6])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(fragmented, moves_done):
    rows = collect_sorted_rows(fragmented.read())
    with stop_at(Location, "move_to", after=moves_done):
        compaction.compact(fragmented)
    assert collect_sorted_rows(fragmented.read()) == rows
    assert len(get_input_files(fragmented)) == 2


def test_compaction_preserves_concurrently_written_file(fragmented, monkeypatch):
    monkeypatch.setattr(
        compaction,
        "check_same_rows",
        lambda *_: write_external_parquet(fragmented, "a.parquet", 3),
    )
    compaction.compact(fragmented)
    assert (fragmented.read().count(), len(get_input_files(fragmented))) == (205, 3)


def test_readers_see_each_row_exactly_once_across_compactions(
    spark, fragmented, tmp_path
):
    def run_stream(job_name: str) -> list[tuple]:
        job = NationalWeatherJob(spark, f"{tmp_path}/{job_name}")
        job.catch_up(weather_stream(spark, fragmented.location.uri))
        return collect_sorted_rows(
            job.read().filter("zone != '01'"), "zone", "ingest_ts", "total_wind_mw"
        )

    special_char_zone = "Å 1/%"
    late_df = weather(spark, [cell_hour(1), cell_hour(1, zone=special_char_zone)])
    fragmented.append(late_df)
    assert run_stream("early") == [
        ("DE", at(0), 402.0),
        (special_char_zone, at(0), 2.0),
    ]
    for _ in range(2):
        fragmented.append(late_df)
        compaction.compact(fragmented)
    fragmented.append(weather(spark, [cell_hour(1, pulled=2)]))
    write_external_parquet(fragmented, "theirs.parquet", 3)

    expected = [
        ("DE", at(0), 406),
        ("DE", at(2), 2),
        ("DE", at(3), 2),
        (special_char_zone, at(0), 6),
    ]
    assert run_stream("early") == run_stream("started afterwards") == expected
    assert (
        fragmented.read().count()
        == spark.read.parquet(fragmented.location.uri).count()
        == 212
    )


def test_only_partitions_with_late_data_are_recompacted(spark, fragmented):
    second_day_df = weather(spark, [cell_hour(30, pulled=24)])
    for _ in range(2):
        fragmented.append(second_day_df)
    assert compaction.compact(fragmented).folders == 3
    assert compaction.compact(fragmented) == compaction.CompactionStats()

    late_rows = [
        cell_hour(30, pulled=25),
        cell_hour(30, pulled=25, zone="FR"),
        cell_hour(60, pulled=48),
    ]
    fragmented.append(weather(spark, late_rows))
    rows = collect_sorted_rows(fragmented.read())
    assert len(rows) == 209
    assert (
        compaction.compact(fragmented, last_day=at(0).date())
        == compaction.CompactionStats()
    )
    assert compaction.compact(fragmented) == compaction.CompactionStats(1, 3, 2, 1)
    assert collect_sorted_rows(fragmented.read()) == rows


def test_large_partition_of_identical_rows_is_split(fragmented, tmp_path):
    size_bytes = sum(
        file.stat().st_size
        for file in read_parquet_bytes(tmp_path)
        if "zone=DE" in str(file)
    )
    compaction.compact(fragmented, target_bytes=size_bytes // 3 + 1)
    assert sum("zone=DE" in file for file in get_input_files(fragmented)) == 3


def test_compaction_check_detects_rows_in_wrong_partition(spark):
    before_df = make_dataframe(
        spark, "_folder string, _rows bigint", [("a", 2), ("b", 1)]
    )
    with pytest.raises(compaction.CompactionError):
        compaction.check_same_rows(
            before_df, make_dataframe(spark, "_folder string, _rows bigint", [("a", 3)])
        )


def test_views_reflect_new_pulls_across_sessions(spark, roots):
    build_warehouse(spark, *roots)
    weather_landing(spark, roots[0]).append(
        weather(spark, [cell_hour(5, pulled=24, zone="01")])
    )
    for session in (spark, spark.newSession()):
        assert_rows(session.table("staging_weather"), "zone", [("01",), ("DE",)])
    assert spark.table("weather_national").count() == 1
    refresh_from_landing(spark, *roots)
    assert spark.table("weather_national").count() == 2


def test_day_with_only_invalid_pulls_is_retried_and_blocks_build(
    pulled, roots, tmp_path, caplog
):
    daily.run_daily(pulled, *roots)
    old_files = read_parquet_bytes(tmp_path / "warehouse")
    payloads = [
        *collect_sorted_rows(pulled.forecast_payloads),
        (2, "DE", at(26), '{"error": true}'),
    ]
    table = make_arrow_table(schemas.FORECAST_PAYLOADS_SCHEMA, payloads)
    pq.write_table(table, f"{pulled.folder}/forecast_payloads.parquet")
    with pytest.raises(EmptyWriteError):
        daily.run_daily(pulled, *roots, retry_delay_seconds=0)
    assert caplog.text.count("refused an empty write") == 4
    assert read_parquet_bytes(tmp_path / "warehouse") == old_files
    assert_rows(
        weather_landing(pulled.spark, roots[0]).rejected.read(), "pull_id", [(2,)]
    )


def test_refresh_loads_late_pull_and_skips_processed_files(spark, roots, tmp_path):
    landing = weather_landing(spark, roots[0])
    landing.append(
        weather(spark, [cell_hour(5, pulled=72, zone=zone) for zone in "abcdef %"])
    )
    refresh_from_landing(spark, *roots)
    for file in read_parquet_bytes(tmp_path / "landing"):
        file.write_bytes(b"made unreadable for the test")
    old_files = read_parquet_bytes(tmp_path / "warehouse/weather_national")

    landing.append(weather(spark, [cell_hour(5, pulled=-24)]))
    assert len(refresh_from_landing(spark, *roots)) == 1
    assert not refresh_from_landing(spark, *roots)
    joined_df = Warehouse(spark, roots[1]).forecast_vs_actual.read()
    assert_rows(joined_df, "ingest_ts", [(at(-24),), (at(0),)])
    new_files = read_parquet_bytes(tmp_path / "warehouse/weather_national")
    assert len(old_files.keys() - new_files.keys()) == 1 < len(old_files)


@pytest.mark.parametrize("commits_done", [None, 2, 3])
def test_withdrawn_actual_is_rolled_back_and_not_reloaded(
    spark, tmp_path, commits_done
):
    pulls = [(5, 0), (6, 0), (7, 0), (5, 1), (5, 1), (5, 30), (None, 2)]
    forecasts_df = weather(
        spark, [cell_hour(*pull) for pull in pulls] + [cell_hour(5, zone="de")]
    )
    valid_pull = [
        reading(5, pulled=24, onshore=1.0),
        reading(6, pulled=24, onshore=2.0000001),
    ]
    invalid_pull = [reading(hour, 48, onshore=2.0) for hour in (5, 6, 7, None)]
    generation_df = generation(spark, valid_pull + invalid_pull)
    zones_df = make_dataframe(spark, schemas.BIDDING_ZONES_SCHEMA, [("DE", "DE_LU")])
    failing_df = find_failing_pulls(forecasts_df, generation_df, zones_df)
    reasons = {0: "unknown_zone", 1: "repeated_key", 2: "null_valid_time", 30: "stale"}
    expected = [(at(ingest_hour), reason) for ingest_hour, reason in reasons.items()]
    assert_rows(
        failing_df, "ingest_ts reason", [*expected, (at(48), "null_valid_time")]
    )

    root = str(tmp_path)
    joined_table = build_tables(forecasts_df, generation_df, root).forecast_vs_actual
    if commits_done:
        with stop_at(FolderSwap, "commit", after=commits_done):
            withdraw_pulls(failing_df, generation_df, root)
    else:
        assert_rows(
            withdraw_pulls(failing_df, generation_df, root).filter(
                col("ingest_ts") == at(0)
            ),
            "valid_time change old_wind_mw new_wind_mw",
            [(at(5), "restated", 2.0, 1.0), (at(7), "removed", 2.0, None)],
        )
    assert withdraw_pulls(
        make_dataframe(spark, WITHDRAWN_PULLS_SCHEMA, []), generation_df, root
    ).isEmpty()
    for later_job in (refresh_warehouse, build_tables):
        later_job(forecasts_df, generation_df, root)
        remaining_rows = [(at(5), at(0), 1.0), (at(6), at(0), 2.0000001)]
        assert_rows(
            joined_table.read(), "valid_time ingest_ts actual_wind_mw", remaining_rows
        )


def test_refresh_scans_generation_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    generation_df = generation(spark, [reading(hour) for hour in range(6)])
    instrumented_df = generation_df.mapInArrow(count_rows, generation_df.schema)
    refresh_warehouse(weather(spark, [cell_hour(5)]), instrumented_df, str(tmp_path))
    assert rows_read.value == 6
    assert_rows(
        Warehouse(spark, str(tmp_path)).forecast_vs_actual.read(),
        "valid_time",
        [(at(5),)],
    )


def test_compaction_writes_one_sorted_file_per_partition(spark, tmp_path):
    landing = weather_landing(spark, str(tmp_path))
    for ingest_hour in (2, 1):
        landing.append(
            weather(spark, [cell_hour(hour, ingest_hour) for hour in (9, 8)])
        )
    compaction.compact(landing)
    (file,) = tmp_path.glob("openmeteo/weather_forecast/*/*/*")
    table = pq.ParquetFile(file).read()
    timestamps = list(
        zip(table["ingest_ts"].to_pylist(), table["valid_time"].to_pylist())
    )
    assert timestamps == [
        (at(ingest_hour), at(hour)) for ingest_hour in (1, 2) for hour in (8, 9)
    ]
