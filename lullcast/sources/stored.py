"""Plain Parquet tables at fixed paths, with crash-safe overwrite and merge."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from lullcast.operators.spread import estimate_partition_count
from lullcast.session import parallel_small_writes
from lullcast.sources.catalog import create_view
from lullcast.sources.files import RUN_ID, Location, named_writer
from lullcast.sources.swap import FolderSwap

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "none"
# Holds the schema and the last batch ID. Parquet readers skip names with a leading underscore.
_STATE = "_state"
# Cost of a merged row relative to a key: it is wide, and buffered by both aggregate and writer.
_MERGED_ROW_WEIGHT = 4


class StoredTable:
    """A table optionally partitioned by an expression (part=<value>) to limit merge rewrites.

    The values of `part` are collected to the driver, so they must be simple and low-cardinality:
    calendar weeks or hash buckets, not keys. A partition may hold any number of files. `rebalance`
    shuffles rows by partition before writing, which limits the file count with many partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._swap = FolderSwap(self._root)
        self._split_by = part
        self._is_split = part is not None
        self._rebalance = rebalance
        self._part = coalesce(lit(part).cast("string"), lit(_NULL_PARTITION))

    @property
    def part(self) -> Column:
        """The expression for a row's partition value."""
        return self._part

    def without_rebalance(self) -> "StoredTable":
        """Return this table with rebalancing off, for input already clustered by partition."""
        return StoredTable(self._spark, self._root.uri, self._split_by, rebalance=False)

    def exists(self) -> bool:
        """Return whether the table has been written at least once."""
        return self._state() is not None

    def parts(self) -> set[str]:
        """Return the values of the existing partitions."""
        self._swap.finish()
        return _list_partitions(self._root)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or the given partitions. Consume the result before they are rewritten."""
        schema = self._schema()
        paths = [self._root.uri]
        if partitions is not None and self._is_split:
            paths = [
                (self._root / _folder(part)).uri
                for part in self.parts() & set(partitions)
            ]
        if not paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths).drop(_PARTITION_COLUMN)

    def offer(self, name: str, extra_exprs: Sequence[str] = ()) -> DataFrame:
        """Create a view of a partitioned table, with extra SQL expressions, and return its rows."""
        schema = self._schema().add(_PARTITION_COLUMN, "string").toDDL()
        return create_view(
            name,
            self._root,
            schema,
            [_PARTITION_COLUMN],
            [f"* except ({_PARTITION_COLUMN})", *extra_exprs],
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        return {part for (part,) in df.select(self._part).distinct().collect()}

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored rows."""
        self._write(df, None, None)
        return self.read()

    def replace_parts(
        self, df: DataFrame, partitions: Collection[str], batch: int | None = None
    ) -> None:
        """Overwrite `partitions` with `df`, leaving other partitions untouched."""
        self._write(df, partitions if self._is_split else None, batch)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> set[str]:
        """Rewrite affected partitions by applying `merge_fn` to their rows plus `changes_df`.

        For non-idempotent changes, pass an increasing `batch` ID: it is committed with the rows,
        and a replayed batch is skipped. Returns the affected partitions either way.
        """
        partitions = self.parts_of(changes_df)
        if not self.exists():
            self.replace_parts(merge_fn(changes_df), partitions, batch)
        elif partitions and not self._is_replay(batch):
            existing_df = self.read(partitions).select(*changes_df.columns)
            self.replace_parts(
                merge_fn(existing_df.unionByName(changes_df)), partitions, batch
            )
        return partitions

    def merge_groups(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        prepare_fn: Callable[[DataFrame], DataFrame],
        aggregate_fn: Callable[[GroupedData], DataFrame],
        batch: int | None = None,
    ) -> set[str]:
        """Merge by applying `prepare_fn` to existing rows and changes, then aggregating by `keys`.

        The keys must determine the partition. A single range shuffle on partition and keys then
        serves both the aggregation and the write, while still spreading a large partition over
        many tasks. The number of ranges scales with the row count to avoid spills.
        """

        def aggregate_by_keys(df: DataFrame) -> DataFrame:
            prepared_df = prepare_fn(df).withColumn(_PARTITION_COLUMN, self._part)
            num_partitions = estimate_partition_count(
                self._spark, df.count() * _MERGED_ROW_WEIGHT
            )
            return aggregate_fn(
                prepared_df.repartitionByRange(
                    num_partitions, _PARTITION_COLUMN, *keys
                ).groupBy(_PARTITION_COLUMN, *keys)
            )

        table = self.without_rebalance()
        return table.merge(
            changes_df, lambda df: aggregate_by_keys(df).drop(_PARTITION_COLUMN), batch
        )

    def _is_replay(self, batch: int | None) -> bool:
        last_batch = self._state()["batch"]
        if batch is None or last_batch is None:
            return False
        if batch < last_batch:
            raise ValueError(
                f"batch {batch} follows batch {last_batch}; was the checkpoint lost?"
            )
        return batch == last_batch

    def _state(self) -> dict | None:
        self._swap.finish()
        state_dir = self._root / _STATE
        return next(
            (json.loads((state_dir / name).read_text()) for name in state_dir.names()),
            None,
        )

    def _schema(self) -> StructType:
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no table has been stored at {self._root.uri}")
        return StructType.fromJson(state["schema"]).toNullable()

    def _write(
        self, df: DataFrame, partitions: Collection[str] | None, batch: int | None
    ) -> None:
        previous_state = self._state()
        if previous_state is None and self._root.names():
            raise FileExistsError(
                f"{self._root.uri} holds something other than a stored table"
            )
        with self._swap.staging() as staging_dir:
            self._write_files(df, staging_dir)
            state = {
                "schema": df.schema.jsonValue(),
                "batch": batch,
                "id": uuid.uuid4().hex,
            }
            (staging_dir / _STATE / f"{RUN_ID}-table.json").create_text(
                json.dumps(state)
            )
            if self._state() != previous_state:
                raise RuntimeError(
                    f"another writer has changed {self._root.uri} meanwhile"
                )
            if previous_state is None or partitions is None:
                self._swap.commit(staging_dir)
                return
            existing_partitions = self.parts()
            staged_partitions = _list_partitions(staging_dir)
            if staged_partitions & existing_partitions.difference(partitions):
                raise ValueError(
                    "some rows lie outside the parts that are being replaced"
                )
            dropped_dirs = map(
                _folder,
                existing_partitions.intersection(partitions) - staged_partitions,
            )
            self._swap.commit(
                staging_dir,
                dict.fromkeys([*map(_folder, staged_partitions), _STATE]),
                [*dropped_dirs],
            )

    def _write_files(self, df: DataFrame, output_dir: Location) -> None:
        if not self._is_split:
            named_writer(df).parquet(output_dir.uri)
            return
        output_df = df.withColumn(_PARTITION_COLUMN, self._part)
        if self._rebalance:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        with parallel_small_writes(df.sparkSession):
            named_writer(output_df).partitionBy(_PARTITION_COLUMN).parquet(
                output_dir.uri
            )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    return spark.createDataFrame([], schema).filter(lit(False))


def _folder(part: str) -> str:
    return f"{_PARTITION_COLUMN}={part}"


def _list_partitions(table: Location) -> set[str]:
    prefix = _folder("")
    return {
        name.removeprefix(prefix) for name in table.names() if name.startswith(prefix)
    }
