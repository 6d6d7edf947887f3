"""Simple-8b encoding: each 64-bit word packs a 4-bit selector and as many equal-width ids as fit.

Ids are encoded in word-aligned blocks. Block offsets let a reader seek to any block, and let the
writer vectorize selector choice across blocks. An id wider than `escape_bits` would force wider
lanes on its neighbours, so it is escaped: its lane holds 0, and its position and value are stored
in a separate list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from baseload.llm.texts import prefix_sums

BLOCK_IDS = 1024
ESCAPE_BITS = 20
PAYLOAD_BITS = 60

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. Each offset array has one entry per block, plus an end offset."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    escape_places: np.ndarray
    escape_values: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray, escape_bits: int = ESCAPE_BITS) -> EncodedIds:
    """Encode unsigned ids of up to 64 bits, greedily choosing the densest selector per word."""
    is_escaped = ids >= 1 << min(escape_bits, PAYLOAD_BITS)
    lanes = np.where(is_escaped, 0, ids)
    selector_at = _find_densest_selectors(lanes)
    starts = _find_word_starts(selector_at)
    selectors = selector_at[starts]
    words = selectors.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    for count, width, word_idx in _group_words_by_selector(selectors):
        offsets = starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for lane in range(count):
            payload |= lanes[offsets + lane].astype(np.uint64) << np.uint64(
                lane * width
            )
        words[word_idx] |= payload
    bounds = np.r_[np.arange(0, len(ids), BLOCK_IDS), len(ids)]
    escape_idx = np.flatnonzero(is_escaped)
    index = (
        np.searchsorted(starts, bounds),
        np.searchsorted(escape_idx, bounds),
        escape_idx,
        ids[escape_idx],
    )
    return EncodedIds(*(part.astype(np.uint64) for part in index), words)


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions [`start`, `stop`), reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    starts = prefix_sums(COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint64)
    for count, width, word_idx in _group_words_by_selector(selectors):
        offsets = starts[word_idx]
        payload = words[word_idx]
        for lane in range(count):
            ids[offsets + lane] = payload >> np.uint64(lane * width) & np.uint64(
                (1 << width) - 1
            )
    escapes = slice(
        encoded.escape_offsets[start_block], encoded.escape_offsets[stop_block]
    )
    base_offset = start_block * BLOCK_IDS
    ids[encoded.escape_places[escapes] - np.uint64(base_offset)] = (
        encoded.escape_values[escapes]
    )
    return ids[start - base_offset : stop - base_offset]


def _find_densest_selectors(lanes: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most ids within the block."""
    selectors = np.full(len(lanes), len(COUNTS) - 1, np.uint8)
    n_blocks = -(-len(lanes) // BLOCK_IDS)
    remaining_in_block = np.tile(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), n_blocks)
    rolling_or, span = lanes, 1
    for count, width in zip(
        COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist(), strict=True
    ):
        rolling_or = rolling_or[: span - count] | rolling_or[count - span :]
        span = count
        fits = (rolling_or < 1 << width) & (
            remaining_in_block[: len(rolling_or)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selector_at: np.ndarray) -> np.ndarray:
    """Find the position of each word's first id, vectorized across blocks."""
    is_start = np.zeros(len(selector_at), bool)
    positions = np.arange(0, len(selector_at), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selector_at[positions]]
        positions = positions[
            (positions % BLOCK_IDS != 0) & (positions < len(selector_at))
        ]
    return np.flatnonzero(is_start)


def _group_words_by_selector(
    selectors: np.ndarray,
) -> list[tuple[int, int, np.ndarray]]:
    """Return (count, width, word indices) for each selector in use that has a payload."""
    return [
        (
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
            np.flatnonzero(selectors == selector),
        )
        for selector in np.flatnonzero(np.bincount(selectors))
        if WIDTHS[selector]
    ]
