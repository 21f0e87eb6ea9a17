"""NumPy views of the Arrow batches passed to tasks, and utilities for ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices.
SLICE_BYTES = 1 << 21


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding `max_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    for start, stop in find_runs((np.cumsum(sizes) - sizes) // max_bytes):
        yield texts.slice(start, stop - start)


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of equal values."""
    starts = np.flatnonzero(
        np.append(True, values[1:] != values[:-1])[: len(values)]
    ).tolist()
    return list(zip(starts, [*starts[1:], len(values)]))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based offsets of a string or binary array that has no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `values` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within its segment, given segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in 8-byte blocks. Spans must be non-empty."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        extra_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return splitmix64_mix(
            splitmix64_mix(blocks[pos] << extra_bits) + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    segment_ids, block_indices = segment_indices((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[segment_ids]
    offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes
