"""Document-level counts and line-level features used by the quality rules."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from baseload.llm.texts import (
    NOT_SPACE,
    Texts,
    byte_class,
    segment_ids,
    concat_ranges,
    segment_sums,
)

REPEAT_WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

_LETTER, _CONTINUATION, _UPPER, _DIGIT, _SYMBOL, _SHOUT, _MARK = _KINDS = range(7)
_CHARS_BY_KIND = {
    _CONTINUATION: "".join(map(chr, range(0x80, 0xC0))),
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _SYMBOL: SYMBOLS,
    _SHOUT: "!?",
    _MARK: string.punctuation,
}
_BYTE_KINDS = bytes(
    next(
        (kind for kind, chars in _CHARS_BY_KIND.items() if chr(byte) in chars), _LETTER
    )
    for byte in range(256)
)
_ENDS_SENTENCE = np.frombuffer(byte_class(rb"[.!?\"]"), bool)


class TextMetrics(NamedTuple):
    """Five counts per text, plus features per non-blank line. Text `i` starts at `bounds[i]`."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    bounds: np.ndarray
    line_chars: np.ndarray
    features: np.ndarray


def compute_text_metrics(column: pa.Array) -> TextMetrics:
    """Compute metrics over each full text, splitting words on ASCII whitespace."""
    texts = Texts.of(column)
    words = texts.words(NOT_SPACE)
    word_texts = words.bare()
    text_idx = segment_ids(words.firsts)
    word_ids = _factorize(word_texts.to_arrow())
    is_repeated = _in_repeated_window(word_ids, text_idx, words.firsts)
    repeats_previous = np.diff(word_ids, prepend=-1) == 0

    line_idx = (
        np.searchsorted(np.flatnonzero(texts.data == 0x0A), words.starts) + text_idx
    )
    line_starts = np.flatnonzero(np.diff(line_idx, prepend=-1))
    repeats_previous[line_starts] = False
    word_bounds = np.r_[line_starts, len(word_ids)]
    bounds = np.searchsorted(line_starts, words.firsts)
    line_ids = _factorize(pc.split_pattern(texts.to_arrow(), "\n").flatten())[
        line_idx[line_starts]
    ]
    is_duplicate = np.ones(len(line_starts), bool)
    is_duplicate[
        np.unique(text_idx[line_starts] << 32 | line_ids, return_index=True)[1]
    ] = False

    byte_bounds = word_texts.offsets[word_bounds]
    bins = segment_ids(byte_bounds) * len(_KINDS) + word_texts.translated(_BYTE_KINDS)
    kind_counts = np.bincount(bins, minlength=len(line_starts) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    n_chars = np.diff(byte_bounds) - kind_counts[:, _CONTINUATION]
    n_words = np.diff(word_bounds)
    n_repeated = segment_sums(is_repeated, word_bounds)
    ratios = np.column_stack(
        [
            np.sqrt(kind_counts[:, _UPPER:] / np.maximum(n_chars, 1)[:, None]),
            n_repeated / n_words,
            segment_sums(repeats_previous, word_bounds) / n_words,
            is_duplicate,
        ]
    )
    # Ratios are noisy for short lines, so also include each one weighted by line length.
    weight = n_words / (n_words + 8)
    ends_sentence = _ENDS_SENTENCE[word_texts.data[byte_bounds[1:] - 1]]
    features = [
        np.ones(len(n_chars)),
        weight,
        ends_sentence,
        ratios,
        ratios * weight[:, None],
    ]
    text_totals = (
        segment_sums(n, bounds)
        for n in (n_chars, kind_counts[:, _SYMBOL], is_duplicate, n_repeated)
    )
    return TextMetrics(
        np.diff(words.firsts), *text_totals, bounds, n_chars, np.column_stack(features)
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return their integer codes."""
    return values.dictionary_encode().indices.to_numpy()


def _in_repeated_window(
    word_ids: np.ndarray, text_idx: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Flag words covered by a word n-gram that occurs more than once in the same text."""
    is_repeated = np.zeros(len(word_ids), bool)
    starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - REPEAT_WINDOW_WORDS + 1, 0)
    )
    if not len(starts):
        return is_repeated
    windows = np.empty((len(starts), REPEAT_WINDOW_WORDS + 1), np.int32)
    windows[:, 0] = text_idx[starts]
    windows[:, 1:] = sliding_window_view(word_ids, REPEAT_WINDOW_WORDS)[starts]
    row_type = pa.binary(windows.strides[0])
    window_ids = _factorize(
        pa.Array.from_buffers(row_type, len(starts), [None, pa.py_buffer(windows)])
    )
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return is_repeated
