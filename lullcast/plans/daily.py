"""Daily job: ingest forecasts and generation, rebuild the warehouse and run the data tests."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from lullcast.ingest.forecasts import ingest_forecasts
from lullcast.ingest.generation import ingest_generation
from lullcast.ingest.report import IngestReport
from lullcast.ingest.requests import DayWindow
from lullcast.plans.build import build_warehouse
from lullcast.quality.data_tests import ACCEPTED_ZONES, run_data_tests
from lullcast.session import coalesced_small_reads
from lullcast.sources.tables import Tables

log = logging.getLogger(__name__)

INGEST_RETRIES = 3
RETRY_DELAY_SECONDS = 300.0


@dataclass(frozen=True)
class DailyRunResult:
    """The output of each step of the daily job."""

    weather: IngestReport
    generation: IngestReport
    models: dict[str, DataFrame]
    test_results: list[Row]

    @property
    def succeeded(self) -> bool:
        """Whether every data test passed."""
        return all(result.passed for result in self.test_results)


def run_daily(
    pulled: Tables,
    landing_root: str,
    warehouse_root: str,
    zones: Collection[str] | None = None,
    accepted_zones: Collection[str] = ACCEPTED_ZONES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    window: DayWindow = DayWindow.ELAPSED,
) -> DailyRunResult:
    """Run the four steps in order. A step that fails after any retries raises and aborts the job.

    An ingest with no valid data to land counts as failed, and each attempt re-reads its input.
    The job is safe to rerun after an interruption at any point: ingests skip already landed data
    and the build overwrites its tables. Failed data tests are reported without a rollback.
    """
    weather_report = _with_retries(
        lambda: ingest_forecasts(
            pulled.forecast_payloads, pulled.grid_cells, landing_root, zones
        ),
        retry_delay_seconds,
    )
    generation_report = _with_retries(
        lambda: ingest_generation(
            pulled.generation_reports, pulled.bidding_zones, landing_root, zones, window
        ),
        retry_delay_seconds,
    )
    models = build_warehouse(pulled.spark, landing_root, warehouse_root)
    with coalesced_small_reads(pulled.spark):
        test_results = run_data_tests(models, accepted_zones).collect()
    for result in test_results:
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return DailyRunResult(weather_report, generation_report, models, test_results)


def _with_retries(
    ingest: Callable[[], IngestReport], delay_seconds: float
) -> IngestReport:
    for attempt in range(1, INGEST_RETRIES + 1):
        try:
            return ingest().unless_refused()
        except Exception:
            log.exception(
                "ingest attempt %d failed; retrying in %g s", attempt, delay_seconds
            )
            time.sleep(delay_seconds)
    return ingest().unless_refused()
