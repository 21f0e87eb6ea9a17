"""Remove boilerplate lines, defined as lines that appear on many different sites.

Raw line frequency is a weak signal because a single site can repeat a line any number of times,
so distinct sites are counted instead. All lines are counted with HyperLogLog sketches, which merge
before the shuffle and have bounded size. Lines near the threshold are then recounted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lullcast.llm.documents import (
    Materializer,
    join_on_document_key,
    document_key,
    bind_once,
    scratch_tables,
    temp_column_name,
    text_or_empty,
)
from lullcast.operators.reuse import materialize

MIN_SITES = 10
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are recounted exactly.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate_lines(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `text`, and add `removed_lines`.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are always kept. A text with no lines removed is unchanged, even if null; a text
    with all lines removed becomes empty. Rows with a null or empty site are cleaned but excluded
    from site counts, and duplicate rows do not increase the counts. Other columns pass through
    unless an output column overwrites them. Empty input returns no rows. Each sketch has
    2 ** `sketch_bits` registers.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    removed_indices_col = temp_column_name()
    with scratch_tables(documents.sparkSession, "lines") as store:
        lines = store(explode_and_hash_lines(documents, site_col))
        boilerplate = store(
            find_boilerplate_lines(lines, store, min_sites, sketch_bits)
        )
        matched_lines = lines.join(boilerplate, "line_hash", "left_semi")
        removals = materialize(
            matched_lines.groupBy("key").agg(
                collect_set("place").alias(removed_indices_col)
            )
        )

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_indices_col
        )
        return array_join(
            transform(remaining_indices, lambda index: all_lines[index]), "\n"
        )

    cleaned_text = bind_once(split(text_or_empty(), "\n"), join_remaining_lines)
    output_columns = {
        "text": when(isnull(removed_indices_col), col("text").cast("string")).otherwise(
            cleaned_text
        ),
        "removed_lines": coalesce(array_size(removed_indices_col), lit(0)).cast(
            "bigint"
        ),
    }
    return (
        join_on_document_key(documents, removals)
        .withColumns(output_columns)
        .drop(removed_indices_col)
    )


def explode_and_hash_lines(documents: DataFrame, site_col: str) -> DataFrame:
    """Return `key`, `site`, line index (`place`) and 128-bit `line_hash` per non-blank line."""
    texts = documents.select(
        document_key(),
        nullif(col(site_col).cast("string"), lit("")).alias("site"),
        split(text_or_empty(), "\n").alias("lines"),
    )
    trimmed_line = btrim("line", lit(" \t\r"))
    line_hash = struct(
        xxhash64(trimmed_line).alias("high"),
        xxhash64(lit(1), trimmed_line).alias("low"),
    )
    return (
        texts.select("key", "site", posexplode("lines").alias("place", "line"))
        .filter(trimmed_line != "")
        .select("key", "site", "place", line_hash.alias("line_hash"))
    )


def find_boilerplate_lines(
    lines: DataFrame, store: Materializer, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each boilerplate `line_hash`, its site count (`sites`) and whether that is `exact`."""
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    error_margin = math.ceil(_MARGIN_STD_ERRORS * standard_error * min_sites)
    lines_with_site = lines.filter("site is not null")
    estimates = store(
        lines_with_site.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"))
        .filter(col("sites") >= min_sites - error_margin)
    )
    is_above_margin = col("sites") > min_sites + error_margin
    exact_counts = (
        lines_with_site.join(
            estimates.filter(~is_above_margin), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"), lit(True).alias("exact"))
        .filter(col("sites") >= min_sites)
    )
    return (
        estimates.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .unionByName(exact_counts)
    )
