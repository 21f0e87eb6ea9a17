"""Strict parsing and formatting of strings from the source data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    call_function,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    split,
    transform,
    when,
)

POSTCODE_LENGTH = 5

# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_NUMBER_CHARACTERS = "0123456789.+-eE"
# Enough optional digits for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 330


def strip(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def pad_postcode(code: Column) -> Column:
    """Restore leading zeros without truncating longer codes, as a plain `lpad` would."""
    return lpad(code, greatest(length(code), lit(POSTCODE_LENGTH)), "0")


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal-point notation; return null for "1,5", "NaN", "1d", etc."""
    number = strip(text).try_cast("double")
    has_valid_chars = btrim(text, lit(_NUMBER_CHARACTERS + _WHITE_SPACE)) == ""
    return when(has_valid_chars & (F.abs(number) < float("inf")), number)


def plain_decimal(number: Column) -> Column:
    """Format as the shortest string with no exponent and at least one decimal place, e.g. 46.0."""
    return call_function("format_number", number, lit(_PLAIN_DECIMAL_FORMAT))


def flatten_header_levels(*levels: Column) -> Column:
    """Flatten a multi-level header into one string, skipping null or empty levels."""
    return concat_ws(" - ", *map(non_empty, levels))


def list_entries(text: Column) -> Column:
    """Split a comma-separated column into an array of stripped, non-empty entries."""
    return array_remove(transform(split(text, ","), strip), "")


def parse_list(text: str) -> list[str]:
    """Split a comma-separated argument into a list of stripped, non-empty entries."""
    return list(filter(None, map(str.strip, text.split(","))))
