"""File and directory utilities for any file system Spark can read. No row data is processed."""

import os
import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Moves are I/O-bound, especially on object stores.
_MAX_PARALLEL_MOVES = 8
# File name prefix that uniquely identifies the table files written by this process.
RUN_ID = f"run-{uuid.uuid4().hex[:16]}"
_HAS_SCHEME_OR_HOST = re.compile(r"[^/:]+:|//")
_LOCAL_FILE_URI = re.compile(r"file:(?://)?(/(?!/).*)", re.DOTALL)


@dataclass(frozen=True)
class Location:
    """A file or directory, given as a local path or as a URI such as hdfs://... or s3a://...."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self.qualified.rpartition("/")[0])

    @cached_property
    def qualified(self) -> str:
        """The normalized, fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The absolute path on a local or mounted disk; None on any other file system."""
        uri = self.uri
        if not _HAS_SCHEME_OR_HOST.match(uri):
            base = _get_working_directory(self.spark).mounted_path
            return base and os.path.normpath(os.path.join(base, uri))
        local_match = _LOCAL_FILE_URI.fullmatch(uri)
        return local_match and os.path.normpath(local_match[1])

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def fresh_child(self, prefix: str) -> "Location":
        """Return a uniquely named location inside this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether this location exists."""
        path = self.mounted_path
        return os.path.exists(path) if path else self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this location is a directory."""
        path = self.mounted_path
        return (
            os.path.isdir(path)
            if path
            else self._fs.getFileStatus(self._path).isDirectory()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, except those Spark treats as hidden."""
        if not self.exists():
            return []
        if (path := self.mounted_path) and os.path.isdir(path):
            entries = os.listdir(path)
        else:
            entries = (
                status.getPath().getName() for status in self._fs.listStatus(self._path)
            )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def matches(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match a glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path) or ()
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def read_start(self, length: int) -> bytes:
        """Read up to `length` bytes from the start of the file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        return self.read_start(self._fs.getFileStatus(self._path).getLen()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, raising FileExistsError if it already exists."""
        temp_file = self.parent.fresh_child("_draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, raising FileExistsError if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if (src := self.mounted_path) and (dst := target.mounted_path):
            _move_local_file(src, dst)
            return
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def merge_into(self, target: "Location") -> None:
        """Move this directory's files to the same relative paths under `target`. Idempotent."""
        self.for_each(lambda name: (self / name).merge_as(target / name), self.names())

    def merge_as(self, target: "Location") -> None:
        """Rename this location to `target`, or merge recursively if that directory exists."""
        try:
            self.move_to(target)
        except FileExistsError:
            if self.is_folder():
                for name in self.names():
                    (self / name).merge_as(target / name)

    def for_each(self, func: Callable, items: Iterable) -> None:
        """Apply `func` to each item: serially on a local or mounted disk, otherwise in parallel."""
        if self.mounted_path:
            for item in items:
                func(item)
        else:
            run_io_in_parallel(func, items)


class StagingFolder:
    """A uniquely named staging directory that its owner can safely delete."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent.fresh_child(prefix)

    def discard(self) -> None:
        """Delete the staging directory and its contents."""
        self.location._fs.delete(self.location._path, True)


def named_writer(rows: DataFrame, prefix: str = RUN_ID) -> DataFrameWriter:
    """Return a writer that starts file names with `prefix` and omits the _SUCCESS marker."""
    return rows.write.option("mapreduce.output.basename", prefix).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )


def input_files(df: DataFrame) -> list[str]:
    """Fetch input file paths in one JVM call, avoiding the two per file made by `inputFiles`."""
    encoded_uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    )
    return [unquote(uri) for uri in encoded_uris.mkString("\n").split("\n") if uri]


def remove_current_run_files(root: Location) -> None:
    """Delete the files this run wrote under `root`, and any directories left empty as a result."""
    run_files = [
        file for depth in ("", "*/") for file in root.matches(f"{depth}{RUN_ID}-*")
    ]
    run_io_in_parallel(lambda file: file._fs.delete(file._path, False), run_files)
    for directory in [*{file.parent for file in run_files}, root] if run_files else ():
        if directory.exists() and not directory._fs.listStatus(directory._path):
            directory._fs.delete(directory._path, False)


def run_io_in_parallel(func: Callable, items: Iterable) -> None:
    """Apply an I/O-bound function to each item using a thread pool."""
    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(func, items))


def _move_local_file(src: str, dst: str) -> None:
    """Move a local path and its Hadoop checksum file, if any, without the overhead of JVM calls."""
    os.makedirs(os.path.dirname(dst), exist_ok=True)
    os.rename(src, dst)
    with suppress(FileNotFoundError):
        os.rename(*("{}/.{}.crc".format(*os.path.split(path)) for path in (src, dst)))


@lru_cache(maxsize=8)
def _get_working_directory(spark: SparkSession) -> Location:
    """Return the default file system's working directory, used to resolve paths with no scheme."""
    return Location(spark, Location(spark, ".").qualified)
