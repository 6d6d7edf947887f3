"""Batches of texts stored in a single UTF-8 byte array for vectorized NumPy processing."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for `Texts.where`, with 1 for each byte in a regex character class."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
UTF8_START_BYTES = byte_class(rb"[^\x80-\xBF]")


class Texts(NamedTuple):
    """Concatenated byte strings: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the strings as a zero-copy Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def where(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return self.translated(table).view(bool)

    def lowered(self) -> Texts:
        """Lowercase ASCII letters, preserving byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, table: bytes) -> Words:
        """Split each text into words, defined as maximal runs of bytes in a `byte_class`."""
        in_word = self.where(table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(
            self.data[in_word], starts, ends, np.searchsorted(starts, self.offsets)
        )


class Words(NamedTuple):
    """The words in a batch of texts; the words of text `i` start at index `firsts[i]`."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def bare(self) -> Texts:
        """Return each word as a separate string, without delimiters."""
        return Texts(self.letters, prefix_sums(self.ends - self.starts))

    def spaced(self) -> Texts:
        """Return each word with one trailing space, so every n-gram is a contiguous string."""
        offsets = prefix_sums(self.ends - self.starts + 1)
        is_letter = np.ones(offsets[-1], bool)
        is_letter[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[is_letter] = self.letters
        return Texts(data, offsets)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings; nulls become empty and malformed bytes become U+FFFD."""
    values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [value.decode(errors="replace") for value in values]


def distinct(column: pa.Array) -> tuple[list, np.ndarray]:
    """Dictionary-encode a column, returning its distinct values and each row's index into them."""
    encoded = column.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the grand total."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, which must run from 0 to `len(values)`."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position up to the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them sorted."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]
