"""Vectorized tokenization and hashing of words and symbol runs for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lullcast.llm.arrays import to_bytes_and_offsets, hash_spans

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte <= 0x20
            else _WORD if byte >= 0x80 or chr(byte).isalnum() else _SYMBOL
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Tokens:
    """Token byte spans in `content`, in text order. `owners` holds each token's text index."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    is_word: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_spans(self.content, self.starts, self.lengths)


def split_tokens(texts: pa.Array, with_symbols: bool = False) -> Tokens:
    """Split texts into alphanumeric runs and, optionally, runs of other visible characters."""
    content, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    byte_classes = _BYTE_CLASSES[content]
    # Non-ASCII punctuation: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    byte_classes[np.flatnonzero(content == 0xC2)[:, None] + [0, 1]] = _SYMBOL
    lead_positions = np.flatnonzero((content | 1) == 0xE3)
    byte_classes[
        lead_positions[content[lead_positions + 1] == 0x80][:, None] + [0, 1, 2]
    ] = _SYMBOL

    run_starts = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(_SPACE)) != 0)
    run_classes = byte_classes[run_starts]
    token_runs = np.flatnonzero(
        run_classes != _SPACE if with_symbols else run_classes == _WORD
    )
    starts = run_starts[token_runs]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return Tokens(
        content,
        starts,
        run_starts[token_runs + 1] - starts,
        text_indices,
        run_classes[token_runs] == _WORD,
    )
