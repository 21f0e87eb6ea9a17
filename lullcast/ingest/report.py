"""Summary metrics for an ingestion run."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lullcast.sources.landing import EmptyWriteError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Row and pull counts for one run, excluding pulls landed by earlier runs."""

    dataset: str
    rows_written: int
    pulls_accepted: int
    pulls_rejected: int
    # Forecast pulls whose location and grid cell counts differ; matched locations are still landed.
    pulls_mismatched: int = 0
    # True if no rows were written and the input was not a replay of already landed batches.
    refused: bool = False

    def logged(self) -> "IngestReport":
        """Log and return the report, using warning level if the write was refused."""
        if self.refused:
            log.warning("refused an empty write: %s", self)
        else:
            log.info("%s", self)
        return self

    def unless_refused(self) -> "IngestReport":
        """Return the report, or raise `EmptyWriteError` if the write was refused."""
        if self.refused:
            raise EmptyWriteError(f"nothing was fit to land: {self}")
        return self


def filter_by_zones(df: DataFrame, zones: Collection[str] | None) -> DataFrame:
    """Filter to the given zones, or return all rows if `zones` is None."""
    return df if zones is None else df.filter(col("zone").isin(list(zones)))
