"""Jobs that load the register's units: a full load and incremental upserts."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from lullcast.operators.reuse import materialize
from lullcast.operators.versions import get_max_per_key
from lullcast.register.capacity import by_location_source
from lullcast.register.units import (
    QUARANTINE_OUTCOMES,
    UNIT_VALUE_COLUMNS,
    assess_records,
    build_file_report,
    filter_valid_units,
)
from lullcast.session import run_concurrently
from lullcast.sources.register_xml import parse_export, parse_records
from lullcast.sources.stored import StoredTable

log = logging.getLogger(__name__)

MAX_LAYERS = 30


@dataclass(frozen=True)
class UnitLoadResult:
    """The stored results of `load_units`."""

    units: DataFrame
    set_aside: DataFrame
    files: DataFrame
    # One row per technology and location source, so at most four.
    capacity: list[Row]

    @property
    def units_written(self) -> int:
        """The number of rows in `units`."""
        return sum(row.units for row in self.capacity)


def load_units(records: DataFrame, centroids: DataFrame, folder: str) -> UnitLoadResult:
    """Load an export, overwriting the `units`, `set_aside` and `files` tables in `folder`."""
    spark = records.sparkSession
    is_quarantined = col("outcome").isin(*QUARANTINE_OUTCOMES)
    assessed_records = materialize(
        assess_records(parse_export(records), centroids).select(
            "record_id",
            "unit_id",
            "file_name",
            "outcome",
            *UNIT_VALUE_COLUMNS,
            when(is_quarantined, col("xml_text")).alias("xml_text"),
        )
    )
    outputs = {
        "units": filter_valid_units(assessed_records).select(
            "record_id", "unit_id", *UNIT_VALUE_COLUMNS
        ),
        "set_aside": assessed_records.filter(is_quarantined).selectExpr(
            *records.columns, "outcome as reason"
        ),
        "files": build_file_report(assessed_records),
    }
    write_tasks = (
        partial(StoredTable(spark, f"{folder}/{name}").replace, df)
        for name, df in outputs.items()
    )
    units, quarantined, file_report = run_concurrently(spark, *write_tasks)
    result = UnitLoadResult(
        units,
        quarantined,
        file_report,
        capacity=sorted(by_location_source(units).collect()),
    )
    log.info("wrote %d units to %s: %s", result.units_written, folder, result.capacity)
    return result


class CurrentUnitsTable:
    """A merge-on-read unit table that accepts register updates in any order and any batching.

    Each unit's latest record is retained, even one that takes the unit out of operation. Such a
    record acts as a tombstone, preventing a late-arriving older update from restoring the unit.
    Each batch is appended as a delta layer; at `max_layers`, they are compacted into the base layer.
    """

    _VERSION = ("changed_at", "sequence_no", "outcome", *UNIT_VALUE_COLUMNS)

    def __init__(self, spark: SparkSession, path: str, max_layers: int = MAX_LAYERS):
        self._table = StoredTable(spark, path, col("layer"), rebalance=False)
        self._max_layers = max_layers

    def exists(self) -> bool:
        """Return whether an export has been stored."""
        return self._table.exists()

    def reset(self, records: DataFrame, centroids: DataFrame) -> None:
        """Overwrite the table with a full export, whose records rank older than any update."""
        parsed = parse_export(records).withColumns(
            {"changed_at": lit(None).cast("timestamp"), "sequence_no": col("record_id")}
        )
        self._replace(self._newest(self._versions(parsed, centroids)))

    def merge(self, updates: DataFrame, centroids: DataFrame) -> None:
        """Upsert a batch of updates. Reapplying a batch leaves all units unchanged."""
        parsed = parse_records(updates).withColumn("sequence_no", col("update_id"))
        next_layer = max(map(int, self._table.parts()), default=0) + 1
        changes = self._newest(self._versions(parsed, centroids))
        self._table.replace_parts(
            changes.withColumn("layer", lit(next_layer)), [str(next_layer)]
        )
        if next_layer >= self._max_layers:
            self._replace(self._current())

    def read(self) -> DataFrame:
        """Return the units in operation; `changed_at` is null if unchanged since the export."""
        return filter_valid_units(self._current()).select(
            "unit_id", *UNIT_VALUE_COLUMNS, "changed_at"
        )

    def _current(self) -> DataFrame:
        versions = self._table.read()
        updated_ids = self._table.read(self._table.parts() - {"0"}).select("unit_id")
        unchanged_units = versions.join(updated_ids, "unit_id", "left_anti").drop(
            "layer"
        )
        return unchanged_units.unionByName(
            self._newest(versions.join(updated_ids, "unit_id", "left_semi"))
        )

    def _replace(self, units: DataFrame) -> None:
        self._table.replace(units.withColumn("layer", lit(0)))

    def _versions(self, parsed: DataFrame, centroids: DataFrame) -> DataFrame:
        parseable_records = parsed.filter(col("technology").isNotNull())
        return assess_records(parseable_records, centroids).select(
            "unit_id", *self._VERSION
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return get_max_per_key(versions, ["unit_id"], self._VERSION)
