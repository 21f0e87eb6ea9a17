"""Random-access Elias-Fano encoding of sorted ints in about 2 + log2(universe / count) bits each."""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, bit width of the low parts, and byte length of the high parts.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_TYPE = np.dtype("<u4")
_SAMPLE_STEP = 256


@dataclass(frozen=True)
class EliasFano:
    """An integer sequence stored as packed low bits and unary-coded gaps between high bits.

    Value i sets bit `(value >> low_width) + i` of `high`. `samples` stores the position of every
    256th set bit, so finding the i-th one scans only the bits between two samples.
    """

    count: int
    low_width: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if np.any(np.diff(values, prepend=0) < 0):
            raise ValueError("values must not be negative or fall")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        set_bits = (values >> low_width) + np.arange(count)
        high = np.zeros(set_bits.max(initial=-1) + 1, bool)
        high[set_bits] = True
        low = (values[:, None] >> np.arange(low_width)) & 1
        samples = set_bits[::_SAMPLE_STEP].astype(_SAMPLE_TYPE)
        return cls(count, low_width, samples, _pack_bits(low), _pack_bits(high))

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> "EliasFano":
        """Deserialize the output of `to_bytes` as a zero-copy view, ignoring trailing bytes."""
        count, low_width, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        samples = np.frombuffer(
            data, _SAMPLE_TYPE, -(-count // _SAMPLE_STEP), _HEADER_BYTES
        )
        payload = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + samples.nbytes)
        low_bytes = -(-count * low_width // 8)
        return cls(
            count,
            low_width,
            samples,
            payload[:low_bytes],
            payload[low_bytes:][:high_bytes],
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, samples, low bits and high bits, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return b"".join([header, self.samples, self.low, self.high])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices `[start, stop)`."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is outside the {self.count} values")
        if start == stop:
            return np.zeros(0, np.int64)
        lo_idx = start // _SAMPLE_STEP
        hi_idx = -(-stop // _SAMPLE_STEP)
        start_bit = int(self.samples[lo_idx])
        stop_bit = (
            int(self.samples[hi_idx])
            if hi_idx < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = start_bit + np.flatnonzero(
            _unpack_bit_range(self.high, start_bit, stop_bit)
        )
        high = set_bits[start % _SAMPLE_STEP :][: stop - start] - np.arange(start, stop)

        width = self.low_width
        low = _unpack_bit_range(self.low, start * width, stop * width).reshape(
            stop - start, width
        )
        return (high << width) | (low @ (1 << np.arange(width)))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
