"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken), as column expressions.

A rolling hash is computed for every k-gram, and the minimum hash in each sliding window is selected
along with its position. Texts that share a run of `window + k - 1` tokens therefore share a
selected hash, whose positions locate the match. Runs shorter than k tokens never match.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lullcast.llm.documents import bind_once, text_or_empty

# Token patterns. Chinese and Japanese are written without spaces, so each character is a token.
WORD_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"\S"

# Spark has no prefix scan over arrays, so the rolling hash is computed in short, unrolled chunks.
_STRETCH = 8


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: `k` tokens per k-gram, `window` k-grams per window, `tokens` regex."""

    k: int = 3
    window: int = 8
    tokens: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.k < 64 or self.window < 1:
            raise ValueError("k must be from 1 to 63, and window positive")

    def fingerprint(self, text: Column) -> Column:
        """Return the selected k-grams in text order, as structs of `hash` and `position`.

        Positions are zero-based token offsets. Case and whitespace are ignored, and null or blank
        text gives an empty array. A text with fewer than k tokens is treated as one k-gram, and a
        text with fewer than `window` k-grams as one window.
        """
        return bind_once(
            self.gram_hashes(text), lambda hashes: window_minima(hashes, self.window)
        )

    def gram_hashes(self, text: Column) -> Column:
        """Compute the 64-bit cyclic polynomial rolling hash of every k-gram."""
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.tokens), 0)
        return bind_once(transform(tokens, lambda token: xxhash64(token)), self._roll)

    def _roll(self, token_hashes: Column) -> Column:
        num_grams = greatest(
            F.size(token_hashes) - (self.k - 1), least(F.size(token_hashes), lit(1))
        )

        def compute_initial_hash(start: Column) -> Column:
            terms = (
                _rotate_left(
                    coalesce(get(token_hashes, start + offset), lit(0)),
                    self.k - 1 - offset,
                )
                for offset in range(self.k)
            )
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        def extend_chunk(start: Column, hashes: list[Column]) -> Column:
            if len(hashes) == _STRETCH:
                return array(*hashes)
            outgoing, incoming = (
                get(token_hashes, start + (len(hashes) - 1 + offset))
                for offset in (0, self.k)
            )
            delta = _rotate_left(outgoing, self.k).bitwiseXOR(incoming)
            next_hash = _rotate_left(hashes[-1], 1).bitwiseXOR(delta)
            return bind_once(
                next_hash, lambda gram_hash: extend_chunk(start, [*hashes, gram_hash])
            )

        chunks = transform(
            sequence(lit(0), num_grams, lit(_STRETCH)),
            lambda start: bind_once(
                compute_initial_hash(start),
                lambda gram_hash: extend_chunk(start, [gram_hash]),
            ),
        )
        return F.slice(flatten(chunks), 1, num_grams)


def window_minima(hashes: Column, window: int) -> Column:
    """Return the `hash` and `position` of each sliding window's minimum, deduplicated by position.

    Ties go to the rightmost position. Each pass merges pairs of equal-sized windows, so only
    log2(window) passes are needed.
    """
    num_hashes = F.size(hashes)
    sizes = (1 << bit for bit in range((window - 1).bit_length()))
    shifts = lit([min(size, window - size) for size in sizes]).cast("array<int>")

    def argmin(left: Column, right: Column) -> Column:
        return when(hashes[right] <= hashes[left], right).otherwise(left)

    def merge_windows(min_positions: Column, shift: Column) -> Column:
        return zip_with(
            min_positions, F.slice(min_positions, shift + 1, num_hashes), argmin
        )

    min_positions = aggregate(
        shifts, transform(hashes, lambda _, position: position), merge_windows
    )
    full_window_positions = F.slice(
        min_positions, 1, greatest(num_hashes - (window - 1), lit(1))
    )
    return transform(
        array_distinct(full_window_positions),
        lambda position: struct(
            hashes[position].alias("hash"), position.alias("position")
        ),
    )


def add_fingerprints(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    settings: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Add the fingerprint of `text_col` as `output_col`, row by row and without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints; null or blank text gets
    an empty one. An existing `output_col` is replaced and all other columns are preserved. Empty
    input produces empty output.
    """
    return documents.withColumn(
        output_col, settings.fingerprint(text_or_empty(text_col))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(array_intersect(left["hash"], right["hash"]))
    union_size = F.size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `<hexadecimal hash>@<position>` entries."""
    entries = transform(
        fingerprint, lambda gram: concat_ws("@", F.hex(gram["hash"]), gram["position"])
    )
    return array_join(entries, " ")


def _rotate_left(bits: Column, shift: int) -> Column:
    return shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, 64 - shift))
