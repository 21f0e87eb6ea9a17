"""Tests for landing storage, stored tables and the checkpoint directory, with crash recovery."""

from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, localtimestamp

from lullcast.quality.coverage import compute_pull_spans
from lullcast.sources.files import Location
from lullcast.sources.folders import Selection
from lullcast.sources.landing import (
    EmptyWriteError,
    generation_landing,
    weather_landing,
)
from lullcast.sources.stored import StoredTable
from lullcast.sources.swap import FolderSwap
from lullcast.sources.tables import Tables
from lullcast.sources.workspace import ensure_checkpoint_dir
from lullcast.warehouse.staging import stage_generation
from tests.samples import (
    MICROSECOND,
    ONSHORE,
    SOLAR,
    at,
    cell_hour,
    make_dataframe,
    weather,
)
from tests.support import assert_rows, read_parquet_bytes, collect_sorted_rows, stop_at


@pytest.fixture
def landing(spark, tmp_path):
    return weather_landing(spark, str(tmp_path))


@pytest.fixture
def pull(spark):
    return make_dataframe(
        spark,
        "valid_time timestamp, wind_speed_80m double",
        [(at(70), 3.0), (None, 4.0)],
    )


def test_append_pull_partitions_by_utc_ingest_date(landing, pull, tmp_path):
    ingest_ts = datetime(2026, 10, 2, 1, tzinfo=timezone(timedelta(hours=3)))
    assert landing.append_pull(pull, "DE", ingest_ts) == 2
    (file,) = read_parquet_bytes(tmp_path)
    assert (
        file.parent
        == tmp_path / "openmeteo/weather_forecast/zone=DE/ingest_date=2026-10-01"
    )
    assert_rows(
        landing.read(), "valid_time ingest_ts", [(None, ingest_ts), (at(70), ingest_ts)]
    )
    assert_rows(
        landing.pull_inventory(),
        "dataset folder slug row_count",
        [
            (
                "weather_forecast",
                "zone=DE/ingest_date=2026-10-01",
                "2026-10-01T22-00-00Z",
                2,
            )
        ],
    )


def test_ingest_ts_defaults_to_single_current_timestamp(landing, pull):
    before = datetime.now(UTC)
    landing.append_pull(pull.repartition(2), "DE")
    ((ingest_ts,),) = set(collect_sorted_rows(landing.read(), "ingest_ts"))
    assert before <= ingest_ts <= datetime.now(UTC)


def test_pulls_in_same_second_do_not_overwrite_existing_files(landing, pull, tmp_path):
    landing.append_pull(pull, "DE", at(6))
    files_before = read_parquet_bytes(tmp_path)
    landing.append_pull(pull, "DE", at(6) + MICROSECOND)
    assert files_before.items() < read_parquet_bytes(tmp_path).items()
    assert landing.read().count() == 4


def test_append_pull_rejects_empty_input(landing, pull, tmp_path):
    with pytest.raises(EmptyWriteError, match="empty"):
        landing.append_pull(pull.filter("wind_speed_80m > 99"), "DE")
    assert not read_parquet_bytes(tmp_path)
    assert landing.read().isEmpty()


def test_append_rejects_naive_timestamps(landing, pull):
    with pytest.raises(ValueError, match="timezone-aware"):
        landing.append_pull(pull, "DE", datetime(2026, 10, 1, 6))
    with pytest.raises(ValueError, match="timezone-aware"):
        landing.append(
            pull.withColumns({"zone": lit("DE"), "ingest_ts": localtimestamp()})
        )


def test_zone_partition_values_round_trip(spark, landing):
    zones = ["01", "1", "DE", "de", "DE ", "a/b=c%", "", "[x]*", "{y}"]
    landing.append(weather(spark, [cell_hour(0, zone=zone) for zone in zones]))
    assert_rows(landing.read(), "zone", zip(zones))
    assert_rows(landing.read(Selection(zones[4:])), "zone", zip(zones[4:]))


def test_partition_filter_prunes_input_files(spark, landing, tmp_path):
    rows = [
        cell_hour(0, day * 24, zone) for zone in ("DE", "de", "FR") for day in range(4)
    ]
    landing.append(weather(spark, rows))
    filtered_df = landing.read(
        Selection(["DE", "NL"], date(2026, 10, 2), date(2026, 10, 3))
    )
    assert len(filtered_df.inputFiles()) == 2
    spans_df = compute_pull_spans(filtered_df)
    assert_rows(
        spans_df, "zone ingest_ts row_count", [("DE", at(24), 1), ("DE", at(48), 1)]
    )
    assert Tables(spark, str(tmp_path)).raw_weather.count() == len(rows)


def test_read_merges_schemas_of_externally_written_files(spark, tmp_path):
    partition_dir = tmp_path / "entsoe/generation/zone=DE/ingest_date=2026-10-02"
    partition_dir.mkdir(parents=True)
    for hour, series in enumerate([{SOLAR: [1.0]}, {"Marine": [3.0], ONSHORE: [2.0]}]):
        table = pa.table(
            {"valid_time": [at(0)], **series, "ingest_ts": [at(24 + hour)]}
        )
        pq.write_table(
            table, partition_dir / f"ingest_ts=2026-10-02T0{hour}-00-00Z.parquet"
        )
    staged_df = stage_generation(generation_landing(spark, str(tmp_path)).read())
    assert_rows(
        staged_df,
        "ingest_ts solar_mw wind_onshore_mw",
        [(at(24), 1.0, None), (at(25), None, 2.0)],
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), floor(col("n") / 10))


def make_int_dataframe(spark, *values) -> DataFrame:
    return make_dataframe(spark, "n int", zip(values))


def test_replace_overwrites_all_rows(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert_rows(
        table.replace(make_int_dataframe(spark, 1, 25, None, -3)),
        "n",
        zip([1, 25, None, -3]),
    )
    assert_rows(table.replace(make_int_dataframe(spark, 2)), "n", [(2,)])
    assert table.replace(make_int_dataframe(spark)).dtypes == [("n", "int")]
    assert table.read().isEmpty()


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.replace(make_int_dataframe(spark, 1, 25))
    unaffected_files = table.read(["2"]).inputFiles()
    assert table.merge(make_int_dataframe(spark, 1, 2, 30), DataFrame.distinct) == {
        "0",
        "3",
    }
    assert_rows(table.read(), "n", zip([1, 2, 25, 30]))
    assert table.read(["2"]).inputFiles() == unaffected_files


def test_merge_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 0, 1, 1):
        assert table.merge(
            make_int_dataframe(spark, batch_id), lambda df: df, batch_id
        ) == {"0"}
    assert_rows(table.read(), "n", zip([0, 1]))
    with pytest.raises(ValueError, match="checkpoint"):
        table.merge(make_int_dataframe(spark, 2), lambda df: df, 0)


@pytest.mark.parametrize("part", [None, "n div 10"])
def test_external_readers_see_only_current_rows_and_stale_files_are_deleted(
    spark, tmp_path, part
):
    table = StoredTable(spark, f"{tmp_path}/table", part and expr(part))
    for run in range(3):
        table.replace(make_int_dataframe(spark, run, 25).coalesce(1))
        table.merge(make_int_dataframe(spark, 9), lambda df: df.coalesce(1))
        assert sorted(pq.read_table(tmp_path / "table")["n"].to_pylist()) == [
            run,
            9,
            25,
        ]
        assert len(read_parquet_bytes(tmp_path)) == (2 if part else 1)


def test_replace_archives_untracked_files_from_previous_run(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    table.replace(make_int_dataframe(spark, 1))
    pq.write_table(
        pa.table({"n": pa.array([2], pa.int32())}), tmp_path / "table/run-0.parquet"
    )
    assert_rows(table.replace(make_int_dataframe(spark, 3)), "n", [(3,)])
    archived_files = read_parquet_bytes(tmp_path / ".table.books/retired")
    assert [file.name for file in archived_files] == ["run-0.parquet"]


def test_replace_rejects_directory_with_unrelated_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        table.replace(make_int_dataframe(spark, 1))


@pytest.mark.parametrize("moves_done", range(2, 10))
def test_interrupted_partition_overwrite_is_atomic(spark, table, moves_done):
    table.replace(make_int_dataframe(spark, 1, 15, 25))
    with stop_at(Location, "move_to", after=moves_done):
        table.replace_parts(make_int_dataframe(spark, 2, 35), ["0", "1", "3"])
    assert_rows(table.read(), "n", zip([1, 15, 25] if moves_done < 3 else [2, 25, 35]))


@pytest.mark.parametrize("moves_done", [0, 2, 3, 4, 5])
def test_interrupted_replace_does_not_lose_data(spark, table, tmp_path, moves_done):
    table.replace(make_int_dataframe(spark, 1))
    with stop_at(Location, "move_to", after=moves_done):
        table.replace(make_int_dataframe(spark, 2))
    if moves_done < 4:
        assert pq.read_table(tmp_path)["n"].to_pylist() == [1]
    assert_rows(table.read(), "n", [(1 if moves_done < 3 else 2,)])


def test_merge_does_not_overwrite_concurrent_write(spark, table, tmp_path, monkeypatch):
    original_staging = FolderSwap.staging

    def stage_after_concurrent_write(swap):
        monkeypatch.undo()
        StoredTable(spark, str(tmp_path)).replace(make_int_dataframe(spark, 7))
        return original_staging(swap)

    table.replace(make_int_dataframe(spark, 25))
    monkeypatch.setattr(FolderSwap, "staging", stage_after_concurrent_write)
    with pytest.raises(RuntimeError, match="another writer"):
        table.merge(make_int_dataframe(spark, 2), DataFrame.distinct)
    assert_rows(table.read(), "n", [(7,)])


def test_partition_overwrite_rejects_rows_outside_target_partitions(spark, table):
    table.replace(make_int_dataframe(spark, 1, 25))
    with pytest.raises(ValueError, match="outside"):
        table.replace_parts(make_int_dataframe(spark, 26), ["0"])


def unconfigured_session(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_is_resolved_from_session():
    session = unconfigured_session("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    assert Path(ensure_checkpoint_dir(unconfigured_session("local[2]"))).is_dir()


def test_resolving_view_after_append_runs_no_file_listing_job(spark, landing):
    landing.offer("landed_zones", {"zone": "zone"})
    landing.append(weather(spark, [cell_hour(0, day * 24) for day in range(40)]))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "opening the view")
    view_df = spark.table("landed_zones")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert view_df.count() == 40
    assert not sc.statusTracker().getJobIdsForGroup("opening the view")
