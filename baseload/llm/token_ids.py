"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded once."""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from baseload.llm.texts import Texts, distinct, prefix_sums, decode_strings
from baseload.parameters import ParameterError

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20
MAX_DEFINITION_BYTES = 64 << 20
MAX_CACHE_BYTES = 100 << 20

_CACHE_ENTRY_BYTES = 120
_WORDS_PER_CALL = 256
_WIDE, _BLANK, _LETTER, _DIGIT, _MARK = range(5)
_CHARS_BY_CLASS = {
    _BLANK: string.whitespace,
    _LETTER: string.ascii_letters,
    _DIGIT: string.digits,
    _MARK: string.punctuation,
}
_BYTE_CLASSES = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHARS_BY_CLASS.items()
            if chr(byte) in chars
        ),
        _WIDE,
    )
    for byte in range(256)
)


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition so executors do not need a copy of the file."""
    path = Path(tokenizer_path)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ParameterError(
            f"{tokenizer_path} is too large to be a tokenizer definition"
        )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def encode(
    tokenizer_json: str, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with `eos_id` after each text, and the per-text offsets."""
    ids, offsets = _get_encoder(tokenizer_json).encode(texts)
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


class WholeTextEncoder:
    """Passes each full text to the tokenizer. Works with any tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets."""
        ids = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in decode_strings(column)
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), prefix_sums(
            list(map(len, ids))
        )


class WordEncoder(WholeTextEncoder):
    """Plain byte-level BPE encoder that splits at pre-token boundaries and caches ids per word."""

    def __init__(self, tokenizer_json: str, memo_bytes: int = MAX_CACHE_BYTES):
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[ord("'")] = True
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            for pair in pairwise(token.content.encode()):
                self._inseparable[pair] = True
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes, self._memo_used = memo_bytes, 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets."""
        texts = Texts.of(_sanitize_utf8(column))
        boundaries = self._cuts(texts)
        words, indices = distinct(Texts(texts.data, boundaries).to_arrow())
        ids = Texts.of(pa.array(self._ids_of(words), pa.large_binary()).take(indices))
        offsets = (
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // ID_TYPE.itemsize
        )
        return ids.data.view(ID_TYPE), offsets

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Find safe splits after letter, digit or punctuation runs, outside special tokens."""
        classes = texts.translated(_BYTE_CLASSES)
        data = texts.data
        prev_class, next_class = classes[:-1], classes[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (
            (prev_class > _BLANK) & (next_class != _WIDE) & (prev_class != next_class)
        )
        # No character from U+00C0 to U+07FF is whitespace.
        is_split[2:-1] |= (
            (data[:-2] >= 0xC3) & (data[:-2] < 0xE0) & (classes[2:] == _BLANK)
        )
        positions = np.flatnonzero(is_split)
        is_split[positions[self._inseparable[data[positions - 1], data[positions]]]] = (
            False
        )
        is_split[texts.offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if self._memo_used > self._memo_bytes:
            self._memo, self._memo_used = {}, 0
        cached_ids = list(map(self._memo.get, words))
        self._learn(
            [word for word, ids in zip(words, cached_ids, strict=True) if ids is None]
        )
        return [
            ids or self._memo[word] for word, ids in zip(words, cached_ids, strict=True)
        ]

    def _learn(self, words: list[bytes]) -> None:
        """Batch-encode and cache words, recovering word boundaries from token byte lengths."""
        decoded = [word.decode() for word in words]
        batches = [
            decoded[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        word_offsets = prefix_sums(np.fromiter(map(len, words), np.int64))
        id_offsets = np.searchsorted(prefix_sums(self._token_bytes[ids]), word_offsets)
        packed = ids.tobytes()
        ids_per_word = (
            packed[start:end]
            for start, end in pairwise((id_offsets * ids.itemsize).tolist())
        )
        self._memo.update(zip(words, ids_per_word, strict=True))
        self._memo_used += (
            len(words) * _CACHE_ENTRY_BYTES + int(word_offsets[-1]) + len(packed)
        )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> WholeTextEncoder:
    """Return the encoder, cached per worker so later tasks reuse its word cache."""
    encoder_cls = (
        WordEncoder
        if _is_plain_byte_level(json.loads(tokenizer_json))
        else WholeTextEncoder
    )
    return encoder_cls(tokenizer_json)


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(spec["model"].get, ["end_of_word_suffix", "continuing_subword_prefix"])
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )


def _sanitize_utf8(column: pa.Array) -> pa.Array:
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(decode_strings(column), pa.large_string())
    return column
