"""Tokenize a corpus, caching results so each distinct word is encoded about once per worker.

Token IDs are stored in binary columns as little-endian uint32 values. Spark can slice, concatenate
and checksum them without decoding, and training code can read them with `numpy.frombuffer`.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lullcast.llm.arrays import to_binary_array, to_bytes_and_offsets, iter_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.dtype("<u4")
END_ID = 0

# Maps an array of UTF-8 texts to an array of their token IDs.
Encode = Callable[[pa.Array], pa.Array]
MapBatches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

ENCODED_SLICE_BYTES = 1 << 22
_MAX_CACHE_BYTES = 24 << 20

# Lookup table of the leading bytes that can start an ASCII or Unicode whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin, Greek or Cyrillic words that form a single pre-tokenizer match in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+$"


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


def make_batch_tokenizer(
    spark: SparkSession, tokenizer_path: str, end_id: int = END_ID
) -> MapBatches:
    """Build a `mapInArrow` function that maps (`doc_id`, `text`) to (`doc_id`, `ids`).

    `text` must come from `to_valid_utf8`. Each text is encoded using the given `tokenizers` file,
    and `end_id` is appended. Special token strings are treated as ordinary text, and truncation and
    padding are disabled. The file is read once and broadcast.
    """
    get_encoder = broadcast_encoder(
        spark, text_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"], ENCODED_SLICE_BYTES):
                ids = pc.binary_join_element_wise(
                    get_encoder()(texts).cast(pa.binary()), end_bytes, b""
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][: len(texts)], "ids": ids}
                )
                batch = batch[len(texts) :]

    return tokenize


def broadcast_encoder(
    spark: SparkSession, build_encoder: Callable[[Any], Encode], source: Any
) -> Callable[[], Encode]:
    """Broadcast `source` and return a getter that builds the encoder once per Python worker.

    Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_encoder() -> Encode:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = build_encoder(
                broadcast_state.value["source"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def text_encoder(definition: str) -> Encode:
    """Build an encoder from a `tokenizers` definition, caching per word if that gives the same IDs."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level_bpe(json.loads(definition)):
        return CachedWordEncoder(_make_word_encoder(tokenizer)).encode

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        encoded = (
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.large_binary()
        )

    return encode_full_texts


class CachedWordEncoder:
    """Encodes texts word by word, using a size-bounded cache of encoded words.

    A word starts at a space followed by a non-whitespace character, or where a symbol or digit
    follows a letter. The standard byte-level BPE pre-tokenizer regex always starts a new match at
    both boundaries, so the token IDs are the same as when encoding the full text.
    """

    def __init__(self, encode_words: Encode, max_bytes: int = _MAX_CACHE_BYTES):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text."""
        # As the cache grows it frees blocks of varying sizes, which Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()
        content, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[1:-1] |= ((content[:-1] | 0x20) - ord("a") < 26) & (
            content[1:] < ord("A")
        )
        after_space = np.flatnonzero(content[:-1] == ord(" ")) + 1
        is_boundary[
            after_space[
                ~_MAY_START_SPACE[content[after_space]] & ~is_boundary[after_space]
            ]
            - 1
        ] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = (
            to_binary_array(content, word_offsets).cast(pa.binary()).dictionary_encode()
        )
        ids, id_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._words
        ):
            # Evict the newer half, since the earliest words tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_ids = self._encode_words(words.take(cache_misses)).cast(pa.binary())
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        return self._ids.take(cache_indices)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE, whose tokens reproduce the input bytes exactly."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_settings = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(model.get(setting) for setting in unsupported_settings)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Encode:
    """Build a word encoder that skips pre-tokenization for plain words."""
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    # Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
    non_printable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    byte_to_unicode = np.arange(256, dtype="<u2")
    for index, byte in enumerate(non_printable):
        byte_to_unicode[byte] = 256 + index

    def encode_words(words: pa.Array) -> pa.Array:
        content, offsets = to_bytes_and_offsets(words)
        mapped_text = byte_to_unicode[content].tobytes().decode("utf-16-le")
        offsets = offsets.tolist()
        plain_mask = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        ids, id_offsets = [], [0]
        for start, stop, is_plain in zip(
            offsets, offsets[1:], np.asarray(plain_mask).tolist()
        ):
            if is_plain:
                ids += [token.id for token in tokenize(mapped_text[start:stop])]
            else:
                pre_tokens = pre_tokenize(content[start:stop].tobytes().decode())
                ids += [
                    token.id
                    for pre_token, _ in pre_tokens
                    for token in tokenize(pre_token)
                ]
            id_offsets.append(len(ids))
        return to_binary_array(np.array(ids, ID_TYPE), np.array(id_offsets))

    return encode_words
