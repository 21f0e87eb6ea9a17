"""Parse the fields of the plant register's XML records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from lullcast.functions.text import non_empty
from lullcast.operators.reuse import evaluate_once


@dataclass(frozen=True)
class RecordKind:
    """The XML tag and file name pattern for one technology's records."""

    technology: str
    tag: str
    file_pattern: str


RECORD_KINDS = (
    RecordKind("wind", "EinheitWind", r"EinheitenWind\.xml"),
    RecordKind("solar", "EinheitSolar", r"EinheitenSolar_[0-9]+\.xml"),
)

# Maps the register's XML element names to output column names.
FIELDS = {
    "EinheitBetriebsstatus": "status_text",
    "Breitengrad": "lat_text",
    "Laengengrad": "lon_text",
    "Nettonennleistung": "capacity_text",
    "Postleitzahl": "plz_text",
    "Inbetriebnahmedatum": "start_text",
}

# XML is case-sensitive but Spark's field matching is not, so tags differing in case are renamed.
_CASE_MISMATCH_PATTERN = r"(</?)(?=(?i:{0})[\s/>])(?!{0})".format("|".join(FIELDS))

# A record is one element (group 1: name, group 2: body) surrounded by declarations and comments.
_XML_MISC_PATTERN = r"(?:[\s\x{FEFF}]++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
_ROOT_TAG_PATTERN = rf"(?s)\A{_XML_MISC_PATTERN}<([^\s/>]++)"
_RECORD_PATTERN = rf"{_ROOT_TAG_PATTERN}(?>[^>]*/>|(.*)</\1\s*>){_XML_MISC_PATTERN}\z"


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse `xml_text`, adding `well_formed`, `technology` (from the root tag) and the raw fields.

    Each field is the untrimmed text of the first direct child with that name: null if absent, ""
    if empty. `technology` is null for malformed records and unknown record types.
    """
    xml_text, tag = col("xml_text"), col("_tag")
    children = from_xml(
        regexp_replace(
            _single_root_xml_or_null(xml_text, tag), _CASE_MISMATCH_PATTERN, "$1_"
        ),
        ", ".join(f"{child} array<string>" for child in FIELDS) + ", _broken string",
        {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_broken"},
    )
    tagged_df = evaluate_once(
        records_df, _tag=regexp_extract(xml_text, _ROOT_TAG_PATTERN, 1)
    )
    well_formed = col("_children").isNotNull() & col("_children._broken").isNull()
    technology_exprs = (when(tag == kind.tag, kind.technology) for kind in RECORD_KINDS)
    field_exprs = (
        get(f"_children.{child}", 0).alias(column) for child, column in FIELDS.items()
    )
    return evaluate_once(tagged_df, _children=children).select(
        *records_df.columns,
        well_formed.alias("well_formed"),
        when(well_formed, coalesce(*technology_exprs)).alias("technology"),
        *field_exprs,
    )


def parse_export(records_df: DataFrame) -> DataFrame:
    """Parse records from wind and solar files. `technology` is null if tag and file disagree."""
    file_name = col("file_name")
    expected_technology = coalesce(
        *(
            when(file_name.rlike(rf"\A{kind.file_pattern}\z"), kind.technology)
            for kind in RECORD_KINDS
        )
    )
    parsed_df = parse_records(records_df.filter(expected_technology.isNotNull()))
    technology = col("technology")
    return parsed_df.withColumn(
        "technology", when(technology == expected_technology, technology)
    )


def _single_root_xml_or_null(xml_text: Column, tag: Column) -> Column:
    """Return the XML to parse, or null if anything other than comments follows the root element.

    The parser stops after the first element and would silently ignore a second. Unless the text
    ends at the first closing root tag, the outermost tags are renamed, so that the result is
    well-formed only if there is a single root element.
    """
    opening_tag, closing_tag = (
        concat(lit(prefix), tag, lit(">")) for prefix in ("<", "</")
    )
    body = coalesce(non_empty(regexp_extract(xml_text, _RECORD_PATTERN, 2)), lit(">"))
    renamed_xml = concat(lit("<_root"), body, lit("</_root>"))
    before_closing = call_function("substring_index", xml_text, closing_tag, lit(1))
    is_single_element = xml_text.startswith(opening_tag) & (
        concat(before_closing, closing_tag) == xml_text
    )
    return when(is_single_element, xml_text).when(
        xml_text.rlike(_RECORD_PATTERN), renamed_xml
    )
