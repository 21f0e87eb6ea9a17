"""Extract records from the XML files of a plant register export."""

import codecs
import itertools
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_extract

from lullcast.sources.files import Location
from lullcast.sources.register_xml import FIELDS, RECORD_KINDS, parse_export
from lullcast.sources.stored import create_empty_df

WIND_FILE = "EinheitenWind.xml"

_UNIT_NUMBER_TAG = "EinheitMastrNummer"
_RAW_RECORD_SCHEMA = "file_name string, xml_text string"
_RECORDS_PER_BATCH = 4096

# A UTF-16 file starts with either a byte order mark or a two-byte "<".
_UTF16_SIGNATURES = {
    codecs.BOM_UTF16_LE: "UTF-16LE",
    codecs.BOM_UTF16_BE: "UTF-16BE",
    b"<\0": "UTF-16LE",
    b"\0<": "UTF-16BE",
}

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class IncompleteExportError(ValueError):
    """Raised when the export is missing a file required to build a correct grid."""


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a full export with `read_records`, raising an error if the wind file is missing."""
    if not (Location(spark, export_dir) / WIND_FILE).exists():
        raise IncompleteExportError(
            f"{export_dir} has no {WIND_FILE}; nothing was changed"
        )
    return read_records(spark, export_dir)


def read_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read wind and solar records as (record_id, unit_id, file_name, xml_text).

    A parser must read a file from the start to distinguish records from comments. Files are
    therefore parsed in parallel, each streamed through a single task regardless of its size. A
    truncated or otherwise malformed file fails the job.

    `xml_text` contains only the fields used downstream. `record_id` is unique within the result,
    and `unit_id` is the record's register number, if any.
    """
    location = Location(spark, export_dir)
    if not location.exists():
        raise FileNotFoundError(export_dir)
    file_groups = defaultdict(list)
    for name, kind in itertools.product(location.names(), RECORD_KINDS):
        if re.fullmatch(kind.file_pattern, name):
            file = location / name
            file_groups[
                kind.tag, _UTF16_SIGNATURES.get(file.read_start(2), "UTF-8")
            ].append(file.uri)
    dfs = (
        _scan_xml_files(spark, paths, tag, encoding)
        for (tag, encoding), paths in file_groups.items()
    )
    unit_number = regexp_extract(
        "xml_text", rf"<{_UNIT_NUMBER_TAG}>\s*[A-Z]*(\d+)\s*<", 1
    )
    return reduce(
        DataFrame.union, dfs, create_empty_df(spark, _RAW_RECORD_SCHEMA)
    ).select(
        monotonically_increasing_id().alias("record_id"),
        unit_number.try_cast("bigint").alias("unit_id"),
        "file_name",
        "xml_text",
    )


def scan_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the raw field values of every wind and solar record in a directory of XML files."""
    return parse_export(read_records(spark, export_dir)).select(
        "file_name", "technology", *FIELDS.values()
    )


def _scan_xml_files(
    spark: SparkSession, paths: list[str], tag: str, encoding: str
) -> DataFrame:
    """Read XML records. The separator only chunks the bytes; the parser gets them all in order."""
    separator = f"</{tag}>"
    return (
        spark.read.option("encoding", encoding)
        .text(paths, lineSep=separator)
        .select(
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("place_in_block"),
            col("value").cast("binary").alias("piece"),
        )
        .repartition(4 * len(paths), "file_name")
        .sortWithinPartitions("file_name", "file_block_start", "place_in_block")
        .select("file_name", "piece")
        .mapInArrow(
            partial(_parse_files, tag, separator.encode(encoding)), _RAW_RECORD_SCHEMA
        )
    )


def _parse_files(
    tag: str, separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for file_name, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
        chunks = (
            separator * bool(index) + chunk
            for index, (_, chunk) in enumerate(file_rows)
        )
        records = _iter_records(chunks, tag)
        try:
            while xml_texts := list(itertools.islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch(
                    {"file_name": [file_name] * len(xml_texts), "xml_text": xml_texts}
                )
        except ElementTree.ParseError as exc:
            raise ValueError(
                f"{file_name} is not a complete XML document: {exc}"
            ) from None


def _iter_records(chunks: Iterable[bytes], tag: str) -> Iterator[str]:
    parser = ElementTree.XMLPullParser(("start", "end"))
    ancestors = []
    for chunk in itertools.chain(chunks, [None]):
        if chunk is None:
            parser.close()
        else:
            parser.feed(chunk)
        for event, element in parser.read_events():
            if event == "start":
                ancestors.append(element)
                continue
            ancestors.pop()
            if element.tag == tag:
                yield _serialize_used_fields(element)
            if len(ancestors) == 1:
                ancestors[0].clear()


def _serialize_used_fields(record: ElementTree.Element) -> str:
    field_values = (
        (name, record.findtext(name)) for name in (_UNIT_NUMBER_TAG, *FIELDS)
    )
    elements = (
        f"<{name}>{escape(text)}</{name}>"
        for name, text in field_values
        if text is not None
    )
    return f"<{record.tag}>{''.join(elements)}</{record.tag}>".replace("\r", "&#13;")
