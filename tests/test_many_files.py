"""Tests for per-file overhead when writing, moving and listing landing directories."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, lit, raise_error, when

from lullcast.plans import daily
from lullcast.plans.build import build_warehouse
from lullcast.schemas import PARTITION_KEY
from lullcast.session import single_listing_job, temporary_settings
from lullcast.sources import small_files
from lullcast.sources.files import Location
from lullcast.sources.folders import append_files
from lullcast.sources.landing import weather_landing
from tests.samples import cell_hour, weather
from tests.support import read_parquet_bytes, collect_sorted_rows, stage_sizes


def test_append_on_mounted_disk_creates_one_file_per_partition(spark, tmp_path):
    landing = weather_landing(spark, str(tmp_path))
    assert (
        landing.append(weather(spark, [cell_hour(0, day * 24) for day in range(5)]))
        == 5
    )
    assert sum(entry.is_file() for entry in tmp_path.rglob("*")) == 5


@pytest.mark.parametrize("is_mounted", [True, False])
def test_append_files_matches_spark_writer_layout_and_rows(
    spark, tmp_path, monkeypatch, is_mounted
):
    def get_file_layout(root: Path) -> list[tuple]:
        files = read_parquet_bytes(root)
        return sorted(
            (f.parent.relative_to(root), pq.read_metadata(f).num_rows) for f in files
        )

    monkeypatch.setattr(small_files, "can_write", lambda *_: is_mounted)
    ascii_zones = [
        "".join(map(chr, range(start, start + 32))) for start in (1, 33, 65, 96)
    ]
    edge_cases = [
        cell_hour(None, zone=zone, wind=None) for zone in (None, "Å", *ascii_zones)
    ]
    large_partition = (
        weather(spark, [cell_hour(1, 24)]).crossJoin(spark.range(25_000)).drop("id")
    )
    df = (
        weather(spark, [*edge_cases, cell_hour(0, ingest_date=None)])
        .union(large_partition)
        .repartition(1)
    )
    actual_dir = tmp_path / "ours"
    expected_dir = tmp_path / "theirs"
    assert (
        append_files(df, Location(spark, str(actual_dir)), rows_per_file=12_000)
        == 25_007
    )
    df.write.option("maxRecordsPerFile", 12_000).partitionBy(*PARTITION_KEY).parquet(
        str(expected_dir)
    )
    assert get_file_layout(actual_dir) == get_file_layout(expected_dir)
    actual_df, expected_df = (
        spark.read.parquet(str(root)) for root in (actual_dir, expected_dir)
    )
    assert actual_df.schema == expected_df.schema
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_failed_write_adds_no_file(spark, tmp_path):
    df = spark.range(0, 4, 1, 4).crossJoin(broadcast(weather(spark, [cell_hour(0)])))
    failing_df = df.withColumn(
        "lat", when(col("id") < 3, 1.0).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        append_files(failing_df, Location(spark, str(tmp_path)))
    assert not read_parquet_bytes(tmp_path)


def test_mounted_path_is_set_only_for_local_uris(spark):
    for uri in ("/a/b%20c/", "file:/a/b%20c", "file:///a//b%20c"):
        assert Location(spark, uri).mounted_path == "/a/b%20c"
    for uri in ("hdfs:///a", "s3a://bucket/a", "file://host/a", "//host/a"):
        assert Location(spark, uri).mounted_path is None


def test_listing_threshold_is_restored_only_after_last_context_exits(spark):
    threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    original_threshold = spark.conf.get(threshold_key)
    with ExitStack() as first_context:
        first_context.enter_context(single_listing_job(spark))
        with single_listing_job(spark):
            first_context.close()
            assert spark.conf.get(threshold_key) == "4"
    assert spark.conf.get(threshold_key) == original_threshold


def test_local_directory_merge_bypasses_jvm_and_preserves_checksums(
    spark, tmp_path, monkeypatch
):
    for name in ("new/a/b/one", "new/a/b/.one.crc", "new/a/c/two", "tree/a/b/old"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    root = Location(spark, str(tmp_path))
    assert root.exists()
    monkeypatch.setattr(
        Location, "_path", property(lambda _: pytest.fail("asked the JVM"))
    )
    (root / "new").merge_into(root / "tree")
    files = {
        str(file.relative_to(tmp_path))
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert files == {
        "tree/a/b/one",
        "tree/a/b/.one.crc",
        "tree/a/c/two",
        "tree/a/b/old",
    }


@pytest.fixture
def many_days(spark, tmp_path):
    """Yield a landing root with 320 single-row files, using Spark's default file open cost."""
    root = f"{tmp_path}/landing"
    df = weather(spark, [cell_hour(0, day * 24) for day in range(320)])
    weather_landing(spark, root).append(df)
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        yield root


def test_daily_data_tests_read_many_small_files_in_few_tasks(
    spark, many_days, monkeypatch
):
    models = {"staging_weather": weather_landing(spark, many_days).read()}
    monkeypatch.setattr(daily, "ingest_forecasts", Mock())
    monkeypatch.setattr(daily, "ingest_generation", Mock())
    monkeypatch.setattr(daily, "build_warehouse", lambda *_: models)
    with stage_sizes(spark) as task_counts:
        assert daily.run_daily(Mock(spark=spark), many_days, "unused").succeeded
    assert max(task_counts) <= 5


def test_build_reads_many_small_files_in_few_tasks(spark, many_days, tmp_path):
    with stage_sizes(spark) as task_counts:
        models = build_warehouse(spark, many_days, f"{tmp_path}/warehouse")
    assert max(task_counts) <= 5
    assert models["weather_national"].count() == 320


def test_null_and_empty_zones_share_partitions_without_losing_rows(spark, tmp_path):
    rows = [
        cell_hour(0, pull_hour, zone) for zone in (None, "") for pull_hour in (0, 24)
    ]
    df = weather(spark, rows).withColumn("a.`b`", lit(1.0)).repartition(1)
    append_files(df, Location(spark, str(tmp_path)))
    assert spark.read.parquet(str(tmp_path)).toArrow()["a.`b`"].to_pylist() == [1.0] * 4
