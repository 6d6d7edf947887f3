"""Entry format for a sparse suffix array that is exact for fixed-length matches.

Every window of that length has an anchor: the start of its minimizer, the 16-byte substring with
the smallest hash. The anchor depends only on the window's content, so equal windows have equal
suffixes at their anchors, and adjacent windows usually share an anchor. Only anchored suffixes are
sorted, each with the surrounding bytes its windows cover. Each window belongs to exactly one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from baseload.llm.texts import Texts, concat_ranges
from baseload.parameters import ParameterError

ANCHOR_BYTES = 16
WINDOW_BATCH_SIZE = 1 << 16

_HASH_MULTIPLIERS = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)
_NO_ANCHOR = np.uint32(0xFFFFFFFF)
_NUMERIC_FIELDS = ("n_after", "n_before", "doc_id", "variant", "position")


class SuffixFormat:
    """Fixed-size record layout whose entries sort bytewise by suffix, context and source."""

    def __init__(self, match_bytes: int):
        if not ANCHOR_BYTES < match_bytes < 256:
            raise ParameterError(
                f"a match must have from {ANCHOR_BYTES + 1} to 255 bytes"
            )
        self.match_bytes = match_bytes
        self.reach = match_bytes - ANCHOR_BYTES
        self.text_bytes = match_bytes + self.reach
        self.content_bytes = self.text_bytes + 2
        self.dtype = np.dtype(
            [
                ("after", "u1", (match_bytes,)),
                ("before", "u1", (self.reach,)),
                *zip(_NUMERIC_FIELDS, ("u1", "u1", ">i8", ">i8", ">i4"), strict=True),
            ]
        )

    def entries(
        self,
        texts: Texts,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        base_offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of entries for texts that start at `base_offsets` in their documents."""
        for offset in range(
            0, len(texts.data) - self.match_bytes + 1, WINDOW_BATCH_SIZE
        ):
            data = texts.data[
                offset : offset + WINDOW_BATCH_SIZE + self.match_bytes - 1
            ]
            in_batch = slice(
                *np.searchsorted(texts.offsets, [offset + 1, offset + len(data)])
            )
            anchors, starts, stops = self._anchors(
                data, texts.offsets[in_batch] - offset
            )
            row = np.searchsorted(texts.offsets, offset + anchors, side="right") - 1
            context = sliding_window_view(np.pad(data, self.reach), self.text_bytes)[
                anchors
            ]
            batch = np.empty(len(anchors), self.dtype)
            batch["before"], batch["after"] = (
                context[:, : self.reach],
                context[:, self.reach :],
            )
            batch["n_before"], batch["n_after"] = anchors - starts, stops - anchors
            batch["doc_id"], batch["variant"] = doc_ids[row], variants[row]
            batch["position"] = (
                base_offsets[row] + offset + anchors - texts.offsets[row]
            )
            self.as_bytes(batch)[:, : self.text_bytes] *= self._covered(batch)
            yield batch

    def as_bytes(self, entries: np.ndarray) -> np.ndarray:
        """View the entries as a byte matrix with one row per entry."""
        return entries.view(np.uint8).reshape(-1, self.dtype.itemsize)

    def as_keys(self, entries: np.ndarray | bytes) -> np.ndarray:
        """View the entries as fixed-width byte strings for use as sort keys."""
        return np.frombuffer(entries, f"S{self.dtype.itemsize}")

    def windows(
        self, entries: np.ndarray, indices: np.ndarray, n_after: np.ndarray
    ) -> np.ndarray:
        """Return the window ending `n_after` bytes past the anchor for each entry in `indices`."""
        context = np.hstack([entries["before"], entries["after"]])
        return sliding_window_view(context, self.match_bytes, axis=1)[
            indices, n_after - ANCHOR_BYTES
        ]

    def pack(
        self, entries: np.ndarray, compressor: zstandard.ZstdCompressor
    ) -> tuple[bytes, bytes]:
        """Compress entries for the shuffle: delta-encoded numeric byte planes and unpadded text."""
        matrix = self.as_bytes(entries)
        planes = np.diff(matrix[:, self.text_bytes :].T, prepend=np.uint8(0))
        text = matrix[:, : self.text_bytes][self._covered(entries)]
        return compressor.compress(planes.tobytes()), compressor.compress(text.data)

    def unpack(self, numbers: bytes, text: bytes) -> np.ndarray:
        """Deserialize entries produced by `pack`."""
        planes = np.frombuffer(zstandard.decompress(numbers), np.uint8)
        planes = planes.reshape(self.dtype.itemsize - self.text_bytes, -1)
        entries = np.zeros(planes.shape[1], self.dtype)
        matrix = self.as_bytes(entries)
        matrix[:, self.text_bytes :] = planes.cumsum(axis=1, dtype=np.uint8).T
        unpadded_text = np.frombuffer(zstandard.decompress(text), np.uint8)
        matrix[:, : self.text_bytes][self._covered(entries)] = unpadded_text
        return entries

    def _covered(self, entries: np.ndarray) -> np.ndarray:
        """Return a mask of the `after` and `before` bytes covered by each entry's windows."""
        after = (
            np.arange(self.match_bytes, dtype=np.uint8) < entries["n_after"][:, None]
        )
        before = (
            np.arange(self.reach, 0, -1, dtype=np.uint8) <= entries["n_before"][:, None]
        )
        return np.hstack([after, before])

    def _anchors(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return anchors and their covered byte ranges, skipping windows that cross a boundary."""
        hashes_8b = (
            np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIERS[0]
        )
        hashes = (hashes_8b[:-8] ^ hashes_8b[8:] >> np.uint64(29)) * _HASH_MULTIPLIERS[
            1
        ]
        minimizers = hashes & ~np.uint64(_NO_ANCHOR) | np.arange(
            len(hashes), dtype=np.uint64
        )
        span = 1
        while step := min(span, self.reach + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        window_anchors = minimizers.astype(np.uint32)
        invalid_starts = np.maximum(boundaries - self.match_bytes + 1, 0)
        window_anchors[
            concat_ranges(
                invalid_starts, np.minimum(boundaries, len(minimizers)) - invalid_starts
            )
        ] = _NO_ANCHOR
        runs = np.flatnonzero(
            np.r_[True, window_anchors[1:] != window_anchors[:-1], True]
        )
        valid_runs = np.flatnonzero(window_anchors[runs[:-1]] != _NO_ANCHOR)
        anchors = window_anchors[runs[valid_runs]].astype(np.int64)
        return anchors, runs[valid_runs], runs[valid_runs + 1] - 1 + self.match_bytes
