"""CLI with one subcommand per job. Exits with status 1 if a check fails or a write is rejected."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lullcast.derived import DerivedTables
from lullcast.functions.text import parse_list
from lullcast.ingest.forecasts import ingest_forecasts
from lullcast.ingest.generation import ingest_generation
from lullcast.ingest.requests import DayWindow
from lullcast.plans.build import build_warehouse, open_warehouse
from lullcast.plans.compaction import compact
from lullcast.plans.daily import RETRY_DELAY_SECONDS, run_daily
from lullcast.plans.publish import publish_warehouse, refresh_grids
from lullcast.plans.refresh import refresh_from_landing
from lullcast.plans.withdrawal import (
    WITHDRAWN_PULLS_SCHEMA,
    find_failing_pulls,
    withdraw_pulls,
)
from lullcast.quality.data_tests import ACCEPTED_ZONES, run_data_tests
from lullcast.quality.diagnostics import check_sources
from lullcast.quality.freshness import freshness
from lullcast.register.grid import build_grid, load_grids
from lullcast.register.load import CurrentUnitsTable, load_units
from lullcast.register.units import postcode_centroids
from lullcast.session import build_session
from lullcast.sources.csv_files import read_postcodes
from lullcast.sources.folders import Selection
from lullcast.sources.json_files import read_forecast_documents
from lullcast.sources.landing import (
    EmptyWriteError,
    generation_landing,
    weather_landing,
)
from lullcast.sources.register_files import IncompleteExportError, read_export
from lullcast.sources.stored import StoredTable, create_empty_df
from lullcast.sources.tables import PulledFiles, Tables
from lullcast.streaming.ingest import ForecastIngestJob
from lullcast.streaming.job import generation_stream, payload_stream, weather_stream
from lullcast.streaming.models import (
    ForecastVsActualJob,
    HourlyActualsJob,
    NationalWeatherJob,
)
from lullcast.streaming.monitors import FreshnessGapJob, LullAlertJob
from lullcast.warehouse.staging import stage_generation
from lullcast.warehouse.store import Warehouse

Report = Callable[[SparkSession, str], DataFrame]
Zones = Collection[str] | None
# A command returns False to signal failure.
Command = Callable[..., bool | None]

PREVIEW_ROWS = 200
REPORT_PACKAGES = (
    "ingest",
    "register",
    "warehouse",
    "quality",
    "forecasts",
    "generation",
    "lulls",
    "zones",
    "learning",
)

_LANDINGS = {"weather": weather_landing, "generation": generation_landing}
_STREAMS = {"weather": weather_stream, "generation": generation_stream}
_STREAM_JOBS = {
    "weather-national": (NationalWeatherJob, ["weather"]),
    "hourly-actuals": (HourlyActualsJob, ["generation"]),
    "forecast-vs-actual": (ForecastVsActualJob, ["weather", "generation"]),
    "lull-alerts": (LullAlertJob, ["weather"]),
    "freshness-gaps": (FreshnessGapJob, ["weather", "generation"]),
}

# Each command parameter maps to the option of the same name, required if it has no default.
_OPTIONS = {
    "tables": {"help": "folder of input tables, <name>.parquet each"},
    "landing": {"help": "root of the landing folders"},
    "warehouse": {"help": "root of the warehouse tables"},
    "out": {"help": "folder to store the result in"},
    "zones": {"type": parse_list, "help": "comma-separated zones; all by default"},
    "accepted_zones": {
        "type": parse_list,
        "help": "comma-separated zones that pass the tests",
    },
    "documents": {
        "help": "folder of zone=<zone>/<pull time>.json, instead of the payload table"
    },
    "grids": {"help": "folder with one grid CSV in each subfolder zone=<zone>"},
    "window": {
        "type": DayWindow,
        "choices": list(DayWindow),
        "help": "what yesterday means",
    },
    "xml_dir": {"help": "folder of the register's XML files"},
    "postcodes": {"help": "CSV file of postcode, latitude and longitude"},
    "units": {"help": "folder that load-register wrote to"},
    "pulls": {"help": "CSV file of source_name, zone, ingest_ts and reason"},
    "first_day": {"type": date.fromisoformat, "help": "first pull day to read"},
    "last_day": {"type": date.fromisoformat, "help": "last pull day to read"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO time with offset; now by default",
    },
    "retry_delay": {
        "type": float,
        "help": "seconds between attempts of an ingest step",
    },
    "dataset": {"choices": list(_LANDINGS)},
    "job": {"choices": list(_STREAM_JOBS)},
    "inbox": {"help": "folder in which Parquet files of forecast payloads appear"},
    "every": {"help": "keep running with this interval, like '5 minutes'"},
    "name": {"help": "the report; an unknown name lists them all"},
}


def _ingest_forecasts(
    spark: SparkSession,
    landing: str,
    tables: str | None = None,
    documents: str | None = None,
    grids: str | None = None,
    zones: Zones = None,
) -> bool:
    """Ingest new forecast pulls into the landing area."""
    if not (tables or (documents and grids)):
        raise SystemExit("give --tables, or both --documents and --grids")
    inputs = PulledFiles(spark, tables, documents, grids)
    return not ingest_forecasts(
        inputs.forecast_payloads, inputs.grid_cells, landing, zones
    ).refused


def _ingest_generation(
    spark: SparkSession,
    tables: str,
    landing: str,
    zones: Zones = None,
    window: DayWindow = DayWindow.ELAPSED,
) -> bool:
    """Ingest new generation pulls into the landing area."""
    inputs = Tables(spark, tables)
    reports = inputs.generation_reports
    bidding_zones = inputs.bidding_zones
    return not ingest_generation(reports, bidding_zones, landing, zones, window).refused


def _load_register(spark: SparkSession, xml_dir: str, postcodes: str, out: str) -> None:
    """Overwrite the unit table with the operating wind and solar units from an XML export."""
    _show_summary(
        load_units(
            *_read_export_and_centroids(spark, xml_dir, postcodes), out
        ).files.orderBy("file_order")
    )


def _merge_register(spark: SparkSession, tables: str, out: str) -> None:
    """Merge register updates into the current units table, seeding it from the export if needed."""
    inputs = Tables(spark, tables)
    units = CurrentUnitsTable(spark, out)
    centroids = postcode_centroids(inputs.postcode_centroids)
    if not units.exists():
        units.reset(inputs.register_records, centroids)
    units.merge(inputs.register_updates, centroids)


def _build_grid(spark: SparkSession, units: str, out: str) -> None:
    """Rebuild the capacity grid CSV by aggregating the unit table."""
    _show_summary(
        build_grid(StoredTable(spark, f"{units}/units").read(), out).orderBy("cell_no")
    )


def _load_grids(spark: SparkSession, grids: str, out: str) -> None:
    """Overwrite the grid table with the per-zone CSV files."""
    load_grids(spark, grids, out)


def _build(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Rebuild the warehouse from the landing area."""
    build_warehouse(spark, landing, warehouse)


def _publish(
    spark: SparkSession, xml_dir: str, postcodes: str, landing: str, warehouse: str
) -> None:
    """Overwrite units, grid and models at their fixed warehouse paths, and register the views."""
    publish_warehouse(
        *_read_export_and_centroids(spark, xml_dir, postcodes), landing, warehouse
    )


def _refresh_grids(
    spark: SparkSession,
    xml_dir: str,
    postcodes: str,
    grids: str,
    documents: str,
    landing: str,
    warehouse: str,
) -> None:
    """Update grid file capacities from a new export, then ingest new pulls using them."""
    records, centroids = _read_export_and_centroids(spark, xml_dir, postcodes)
    payloads = read_forecast_documents(spark, documents)
    refresh_grids(records, centroids, payloads, grids, landing, warehouse)


def _refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    first_day: date | None = None,
    last_day: date | None = None,
    zones: Zones = None,
) -> None:
    """Incrementally update the warehouse from unprocessed landing files."""
    refresh_from_landing(
        spark, landing, warehouse, Selection(zones, first_day, last_day)
    )


def _withdraw(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    tables: str | None = None,
    pulls: str | None = None,
) -> None:
    """Withdraw the pulls in --pulls and, if --tables supplies the zones, any that fail a test."""
    landed = DerivedTables(spark, landing)
    to_withdraw = create_empty_df(spark, WITHDRAWN_PULLS_SCHEMA)
    if pulls:
        to_withdraw = spark.read.csv(
            pulls, WITHDRAWN_PULLS_SCHEMA, header=True, mode="FAILFAST"
        )
    if tables:
        zones = Tables(spark, tables).bidding_zones
        to_withdraw = to_withdraw.unionByName(
            find_failing_pulls(landed.weather, landed.generation, zones)
        )
    _show_summary(
        withdraw_pulls(to_withdraw, landed.generation, warehouse)
        .groupBy("change")
        .count()
    )


def _merge_generation(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    first_day: date | None = None,
    last_day: date | None = None,
    zones: Zones = None,
) -> None:
    """Merge the selected pull days into the current generation table (all 17 series)."""
    landed = generation_landing(spark, landing).read(
        Selection(zones, first_day, last_day)
    )
    Warehouse(spark, warehouse).merge_generation(stage_generation(landed))


def _test(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    accepted_zones: Collection[str] = ACCEPTED_ZONES,
) -> bool:
    """Run the data tests on the built warehouse."""
    results = run_data_tests(
        open_warehouse(spark, landing, warehouse), accepted_zones
    ).collect()
    _show_summary(spark.createDataFrame(results))
    return all(result.passed for result in results)


def _freshness(
    spark: SparkSession,
    landing: str,
    as_of: datetime | None = None,
    out: str | None = None,
) -> bool:
    """Report freshness for both sources and any stale zones; fail on a source-level error."""
    sources = (dataset(spark, landing).read() for dataset in _LANDINGS.values())
    report = check_sources(partial(freshness, as_of=as_of), *sources).persist()
    if out:
        StoredTable(spark, out).replace(report)
    _show_summary(
        report.filter("zone is null or status != 'pass'").orderBy("zone", "source_name")
    )
    return report.filter("zone is null and status = 'error'").isEmpty()


def _daily(
    spark: SparkSession,
    tables: str,
    landing: str,
    warehouse: str,
    documents: str | None = None,
    grids: str | None = None,
    zones: Zones = None,
    accepted_zones: Collection[str] = ACCEPTED_ZONES,
    retry_delay: float = RETRY_DELAY_SECONDS,
    window: DayWindow = DayWindow.ELAPSED,
) -> bool:
    """Ingest both sources, rebuild the warehouse and run the data tests."""
    inputs = PulledFiles(spark, tables, documents, grids)
    run = run_daily(
        inputs, landing, warehouse, zones, accepted_zones, retry_delay, window
    )
    return run.succeeded


def _compact(
    spark: SparkSession,
    landing: str,
    dataset: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Compact the partitions of a landing dataset that have too many small files."""
    print(compact(_LANDINGS[dataset](spark, landing), first_day, last_day))


def _stream(
    spark: SparkSession, job: str, landing: str, out: str, every: str | None = None
) -> None:
    """Run a streaming job that updates a table from the landing files."""
    job_class, sources = _STREAM_JOBS[job]
    streams = (
        _STREAMS[source](spark, _LANDINGS[source](spark, landing).location.uri)
        for source in sources
    )
    job_class(spark, out).start(*streams, every=every).awaitTermination()


def _stream_forecasts(
    spark: SparkSession,
    inbox: str,
    landing: str,
    out: str,
    tables: str | None = None,
    grids: str | None = None,
    every: str | None = None,
) -> None:
    """Ingest forecast payloads as their files arrive."""
    if not (tables or grids):
        raise SystemExit("give --tables or --grids")
    job = ForecastIngestJob(
        spark, out, PulledFiles(spark, tables, grids=grids), landing
    )
    job.start(payload_stream(spark, inbox), every=every).awaitTermination()


def _report(
    spark: SparkSession, name: str, tables: str, out: str | None = None
) -> bool:
    """Run a report on the input tables, and preview it or write it to a new Parquet directory."""
    reports = find_reports()
    if name not in reports:
        print("Unknown report. Choose one of:", *sorted(reports), sep="\n  ")
        return False
    result = reports[name](spark, tables)
    if out:
        result.write.parquet(out)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
    return True


COMMANDS: dict[str, Command] = {
    "ingest-forecasts": _ingest_forecasts,
    "ingest-generation": _ingest_generation,
    "load-register": _load_register,
    "merge-register": _merge_register,
    "build-grid": _build_grid,
    "load-grids": _load_grids,
    "refresh-grids": _refresh_grids,
    "build": _build,
    "publish": _publish,
    "refresh": _refresh,
    "withdraw": _withdraw,
    "merge-generation": _merge_generation,
    "test": _test,
    "freshness": _freshness,
    "daily": _daily,
    "compact": _compact,
    "stream": _stream,
    "stream-forecasts": _stream_forecasts,
    "report": _report,
}


def find_reports(
    root: str = "lullcast", packages: Sequence[str] = REPORT_PACKAGES
) -> dict[str, Report]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"{root}.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lullcast").setLevel(logging.INFO)
    command = COMMANDS[options.pop("command")]
    try:
        return 1 if command(build_session(), **options) is False else 0
    except (EmptyWriteError, IncompleteExportError) as exc:
        print(exc)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lullcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def _read_export_and_centroids(
    spark: SparkSession, xml_dir: str, postcodes: str
) -> tuple[DataFrame, DataFrame]:
    return read_export(spark, xml_dir), postcode_centroids(
        read_postcodes(spark, postcodes)
    )


def _show_summary(df: DataFrame) -> None:
    """Print a small summary in full. Expects at most one row per zone, file, cell or test."""
    df.show(df.count(), truncate=False)
