"""The append-only landing layer: <root>/<source>/<dataset>/zone=<zone>/ingest_date=<pull date>.

A batch is written to a staging directory, marked as ready and only then published. A failure
before the marker is written leaves nothing visible; after that, the next writer completes the
commit. Pull log entries are committed together with the rows, which makes retries idempotent.

Each dataset has a sibling metadata directory, <dataset>.books, which holds the pull logs, the
rejected input and the files replaced by compaction.
"""

import hashlib
import zlib
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, lit
from pyspark.sql.types import StructType, TimestampType

from lullcast.functions.clock import instant_literal, slug
from lullcast.schemas import (
    PARTITION_KEY,
    LANDED_GENERATION_SCHEMA,
    LANDED_WEATHER_SCHEMA,
    STAMP_COLUMNS,
    quoted,
)
from lullcast.session import run_concurrently
from lullcast.sources.books import PullLog
from lullcast.sources.catalog import create_view, refresh_views
from lullcast.sources.files import Location, StagingFolder
from lullcast.sources.folders import (
    ALL_PARTITIONS,
    Selection,
    scan_partitions,
    write_folders,
)
from lullcast.sources.stored import create_empty_df
from lullcast.sources.swap import FolderSwap

# File name prefix for the output of compaction.
COMPACTED = "compacted"

_READY = "_READY"


class EmptyWriteError(ValueError):
    """Raised when there are no rows to write, which suggests a failed pull."""


class LandingDataset:
    """A dataset in the landing layer. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, root: str, source: str, dataset: str, schema: str
    ):
        self.spark = spark
        self.dataset = dataset
        self.schema = schema
        self.location = Location(spark, root) / source / dataset
        metadata_dir = Location(spark, root) / source / f"{dataset}.books"
        self.pulls = PullLog(metadata_dir / "pulls")
        self.rejected = PullLog(metadata_dir / "rejected")
        self.compactions = FolderSwap(self.location, metadata_dir)
        self._excused = PullLog(metadata_dir / "excused")
        self._spellings = metadata_dir / "columns"
        self._staging = metadata_dir / "staging"

    def read(self, partition_filter: Selection = ALL_PARTITIONS) -> DataFrame:
        """Read with the declared schema. Missing columns are null and extra columns are ignored."""
        self.compactions.finish()
        return self.read_paths(partition_filter.folders(self.location))

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given partition directories or files with the declared schema."""
        if not paths:
            return create_empty_df(self.spark, self.schema)
        # Spark reads an empty partition value back as null.
        return scan_partitions(self.location, paths, self.schema).fillna("", ["zone"])

    def offer(self, view_name: str, aliases: Mapping[str, str]) -> DataFrame:
        """Create a view of the given columns under their aliases. It also reflects later pulls."""
        self.compactions.finish()
        source_exprs = {column: quoted(column) for column in aliases} | {
            "zone": "coalesce(zone, '')"
        }
        select_exprs = [
            f"{source_exprs[column]} as {alias}" for column, alias in aliases.items()
        ]
        return create_view(
            view_name, self.location, self.schema, PARTITION_KEY, select_exprs
        )

    def column_names(self, headers: Iterable[str]) -> dict[str, str]:
        """Map each source header to a column name, using the header itself unless it collides.

        Spark column names are case-insensitive. The declared spelling, or else the first one seen
        (which is persisted), keeps the name. Other spellings are suffixed with "~" and a checksum.
        """
        declared_names = {
            name.casefold(): name for name in StructType.fromDDL(self.schema).names
        }

        def resolve_column_name(header: str) -> str:
            canonical_name = declared_names.get(header.casefold())
            if canonical_name is None:
                name_file = (
                    self._spellings
                    / hashlib.sha256(header.casefold().encode()).hexdigest()
                )
                if not name_file.exists():
                    name_file.create_text(header)
                canonical_name = name_file.read_text()
            is_available = header == canonical_name and header not in STAMP_COLUMNS
            return (
                header
                if is_available
                else f"{header}~{zlib.crc32(header.encode()):08x}"
            )

        return {header: resolve_column_name(header) for header in headers}

    def append_pull(
        self, df: DataFrame, zone: str, ingest_ts: datetime | None = None
    ) -> int:
        """Append a single pull, setting the same `ingest_ts` (default: now) on every row."""
        ingest_ts_col = instant_literal(ingest_ts or datetime.now(UTC), "ingest_ts")
        return self.append(
            df.withColumns({"zone": lit(zone), "ingest_ts": ingest_ts_col})
        )

    def append(self, df: DataFrame) -> int:
        """Append rows that already have `zone` and `ingest_ts`, and return the row count."""
        self.finish_interrupted()
        row_count = self._land(df, {})
        if not row_count:
            raise EmptyWriteError(
                f"the input for {self.dataset} is empty; nothing was landed"
            )
        return row_count

    def not_landed(self, incoming_df: DataFrame, pull_key: list[str]) -> DataFrame:
        """Return the rows of pulls that `append_once` has not written yet."""
        self.finish_interrupted()
        return self.pulls.unrecorded(incoming_df, pull_key)

    def append_once(
        self,
        df: DataFrame,
        pull_key: list[str],
        pulls: DataFrame,
        rejected: DataFrame,
        excused: DataFrame | None,
    ) -> int:
        """Atomically append rows, log their pulls and quarantine rejected input.

        If there are no rows, the dataset's partitions are untouched. A rejected pull may be
        resubmitted, e.g. once its zone is configured, but is quarantined only once. `excused` holds
        the pulls that produced no rows in an otherwise non-empty batch.
        """
        log_entries = {
            self.pulls: pulls,
            self.rejected: self.rejected.unrecorded(rejected, pull_key),
        }
        if excused is not None:
            keys_df = excused.select(*dict.fromkeys([*pull_key, "pulled_at"]))
            log_entries[self._excused] = self._excused.unrecorded(keys_df, pull_key)
        return self._land(df, log_entries)

    def is_replay(self, incoming_df: DataFrame, pull_key: list[str]) -> bool:
        """Return whether the input is non-empty and every pull was in a batch that wrote rows."""
        unprocessed_df = self._excused.unrecorded(
            self.pulls.unrecorded(incoming_df, pull_key), pull_key
        )
        return unprocessed_df.isEmpty() and not incoming_df.isEmpty()

    def finish_interrupted(self) -> None:
        """Publish any fully staged batches left by an interrupted writer."""
        self.compactions.finish()
        for name in self._staging.names():
            if (self._staging / name / _READY).exists():
                self._publish(self._staging / name)

    def pull_inventory(self) -> DataFrame:
        """Return one row per ingested pull, with its partition path, slug and row count."""
        ingest_date = col("ingest_date").cast("string")
        partition_path = format_string("zone=%s/ingest_date=%s", "zone", ingest_date)
        return (
            self.read()
            .groupBy(*PARTITION_KEY, "ingest_ts")
            .agg(count("*").alias("row_count"))
            .select(
                lit(self.dataset).alias("dataset"),
                "zone",
                "ingest_ts",
                partition_path.alias("folder"),
                slug("ingest_ts").alias("slug"),
                "row_count",
            )
        )

    def _land(self, df: DataFrame, log_entries: dict[PullLog, DataFrame]) -> int:
        if not isinstance(df.schema["ingest_ts"].dataType, TimestampType):
            raise ValueError("ingest_ts must be a timezone-aware timestamp column")
        staging = StagingFolder(self._staging, "batch")
        batch_dir = staging.location
        row_count, *_ = run_concurrently(
            self.spark,
            partial(write_folders, df, batch_dir / "rows"),
            *(
                partial(log.stage, entries_df, batch_dir)
                for log, entries_df in log_entries.items()
            ),
        )
        (batch_dir / _READY).create_text("")
        self._publish(batch_dir)
        staging.discard()
        return row_count

    def _publish(self, batch_dir: Location) -> None:
        (batch_dir / "rows").merge_into(self.location)
        for log in (self.rejected, self._excused, self.pulls):
            log.publish(batch_dir)
        refresh_views(self.location)


def weather_landing(spark: SparkSession, root: str) -> LandingDataset:
    """Return the weather forecast dataset under a landing root."""
    return LandingDataset(
        spark, root, "openmeteo", "weather_forecast", LANDED_WEATHER_SCHEMA
    )


def generation_landing(spark: SparkSession, root: str) -> LandingDataset:
    """Return the generation dataset under a landing root. Columns are named by source header."""
    return LandingDataset(spark, root, "entsoe", "generation", LANDED_GENERATION_SCHEMA)
