"""A word-level BPE tokenizer compiled into a cascade of two deterministic transducers.

The splitter has six states and marks the start of each piece (pre-token) matched by the tokenizer's
regex. Its input is split into chunks, each chunk is reduced to a map from entry state to exit
state, and a parallel prefix scan composes the maps so all chunks can be processed in parallel.

The merger consumes the bytes of a piece, and each transition stores the number of tokens it emits.
It returns to its start state after every piece, so duplicate pieces are processed only once.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from baseload.llm.texts import Texts, distinct, segment_sums
from baseload.parameters import ParameterError

CHUNK_BYTES = 64
MAX_TRANSITIONS = 1_000_000

# The pre-tokenizer pattern and normalizers that the splitter supports.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]

SPACE, DIGIT, MARK, APOSTROPHE, LETTER, S_T_M_D, R_V, L, E, CONTINUATION = KINDS = (
    range(10)
)
BETWEEN, IN_WORD, IN_MARKS, AFTER_APOSTROPHE, WANTS_E, WANTS_L = STATES = range(6)
CUT_HERE, CUT_ONE_BACK = 1, 2

_CONTRACTION_KINDS = {
    "'": APOSTROPHE,
    **dict.fromkeys("stmd", S_T_M_D),
    **dict.fromkeys("rv", R_V),
    "l": L,
    "e": E,
}
_WORD_END = b" "
_NO_MERGE = 1 << 30
_COUNT_BITS = 16
_COUNT_MASK = (1 << _COUNT_BITS) - 1
# Below U+0300 there are no combining characters and only two non-ASCII whitespace characters.
_NEEDS_NORMALIZER = "[^\x00-\x84\x86-\x9f\xa1-˿]"


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """Return the splitter's next state and emitted split flags for a byte of the given kind."""
    if kind == CONTINUATION:
        return state, 0
    if state == AFTER_APOSTROPHE:
        contraction_states = {S_T_M_D: BETWEEN, R_V: WANTS_E, L: WANTS_L}
        return (
            (contraction_states[kind], 0)
            if kind in contraction_states
            else _split_step(IN_MARKS, kind)
        )
    if state in (WANTS_E, WANTS_L):
        if kind == (E if state == WANTS_E else L):
            return BETWEEN, 0
        next_state, split_flags = _split_step(IN_WORD, kind)
        return next_state, split_flags | CUT_ONE_BACK
    if kind in (SPACE, DIGIT):
        return BETWEEN, CUT_HERE if kind == DIGIT else 0
    if kind in (MARK, APOSTROPHE):
        if state == IN_MARKS:
            return IN_MARKS, 0
        return AFTER_APOSTROPHE if kind == APOSTROPHE else IN_MARKS, CUT_HERE
    return IN_WORD, 0 if state == IN_WORD else CUT_HERE


_NEXT_STATE, _CUTS = np.array(
    [_split_step(state, kind) for kind in KINDS for state in STATES], np.uint8
).T.copy()


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Run a prefix scan in log2(rows) steps, so that row `i` composes state maps 0 through `i`."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


def find_piece_starts(kinds: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Run the splitter and return the start offset of each piece."""
    padded = np.pad(
        kinds, (0, chunk_bytes - len(kinds) % chunk_bytes), constant_values=SPACE
    )
    steps = np.ascontiguousarray(padded.reshape(-1, chunk_bytes).T) * np.uint8(
        len(STATES)
    )
    state_maps = np.array(STATES, np.uint8)[:, None]
    for step in steps:
        state_maps = _NEXT_STATE.take(step + state_maps)
    states = np.r_[BETWEEN, compose_prefixes(state_maps.T)[:-1, BETWEEN]].astype(
        np.uint8
    )
    split_flags = np.empty_like(steps)
    for i, step in enumerate(steps):
        split_flags[i], states = _CUTS.take(step + states), _NEXT_STATE.take(
            step + states
        )
    split_flags = split_flags.T.ravel()
    return np.flatnonzero(
        (split_flags[:-1] & CUT_HERE | split_flags[1:] & CUT_ONE_BACK) != 0
    )


class MergeTransducer:
    """Transducer that applies BPE merges to map bytes to token counts.

    A state is the suffix of the input so far whose tokenization can still change. The full state
    machine is too large to build, so transitions are compiled lazily and the cache is cleared when
    it reaches `max_transitions`. Clearing it affects performance but never correctness.
    """

    def __init__(
        self, merges: list[tuple[bytes, bytes]], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [
            *(left + right for left, right in merges),
            *(bytes([b]) for b in range(256)),
        ]
        self._token_prefixes = {
            token[: n + 1] for token in tokens for n in range(len(token))
        }
        self._max_transitions = max_transitions
        self._pending = [b""]
        self._states = {b"": 0}
        # Maps state + byte to next state + emitted token count; the low bits of a state are zero.
        self._transitions: dict[int, int] = {}

    def count(self, piece: bytes) -> int:
        """Count the tokens emitted for a piece followed by the end-of-word marker."""
        transitions = self._transitions
        state = 0
        num_tokens = 0
        for byte in piece + _WORD_END:
            transition = transitions.get(state + byte) or self._compile(state, byte)
            emitted = transition & _COUNT_MASK
            state = transition - emitted
            num_tokens += emitted
        return num_tokens

    def _compile(self, state: int, byte: int) -> int:
        word = self._pending[state >> _COUNT_BITS] + bytes([byte])
        stable_tokens = (
            self._merged(word) if word.endswith(_WORD_END) else self._settled(word)
        )
        suffix = word[sum(map(len, stable_tokens)) :]
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._pending, self._states = [b""], {b"": 0}
            return self._state_of(suffix) + len(stable_tokens)
        transition = self._transitions[state + byte] = self._state_of(suffix) + len(
            stable_tokens
        )
        return transition

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending) << _COUNT_BITS
            self._pending.append(pending)
        return self._states[pending]

    def _settled(self, word: bytes) -> list[bytes]:
        """Return the leading tokens of a partial word that no further input can change.

        The token covering the last byte must start at a suffix that is a prefix of some token. Text
        before a token boundary merges independently, so the common prefix of all cases is stable.
        """
        stable_tokens = None
        for start in range(len(word)):
            if word[start:] in self._token_prefixes:
                tokens = self._merged(word[:start])
                stable_tokens = tokens if stable_tokens is None else stable_tokens
                while stable_tokens != tokens[: len(stable_tokens)]:
                    stable_tokens.pop()
                if not stable_tokens:
                    break
        return stable_tokens

    def _merged(self, word: bytes) -> list[bytes]:
        """Apply BPE merges in rank order, with the end-of-word marker attached to the last byte."""
        symbols = [word[i : i + 1] for i in range(len(word))]
        if word.endswith(_WORD_END):
            symbols[-2:] = [word[-2:]]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(symbols)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((symbols[i - 1], symbols[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((symbols[i], symbols[i + 1]), _NO_MERGE)
        return symbols


class CompiledTokenizer:
    """Counts tokens for a `tokenizers` definition without materializing them."""

    def __init__(self, tokenizer_json: str, max_transitions: int = MAX_TRANSITIONS):
        spec = parse_compilable_spec(tokenizer_json)
        model = spec["model"]
        byte_decoder = _byte_alphabet()

        def decode_symbol(symbol: str) -> bytes:
            stem = symbol.removesuffix(model["end_of_word_suffix"])
            return stem.translate(byte_decoder).encode("latin-1") + _WORD_END * (
                stem != symbol
            )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = MergeTransducer(
            [(decode_symbol(left), decode_symbol(right)) for left, right in pairs],
            max_transitions,
        )
        # Unicode tables differ between versions, so use the tokenizer's own for rare characters.
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._byte_kinds = bytes(
            [*map(self._kind_of, map(chr, range(128))), *[CONTINUATION] * 128]
        )
        self._wide_kinds = np.full(0x110000, CONTINUATION, np.uint8)

    def count(self, texts: list[str], chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
        """Return the token count of each text; each special token counts as one."""
        plain_texts, special_counts = zip(
            *(self._specials.subn(" ", text) for text in texts), strict=True
        )
        normalized = Texts.of(
            pa.array(
                [f"{self._normalized(t)} " for t in plain_texts], pa.large_string()
            )
        )
        starts = find_piece_starts(self._kinds(normalized), chunk_bytes)
        pieces = Texts(normalized.data, np.r_[starts, len(normalized.data)]).to_arrow()
        trimmed = pc.ascii_rtrim_whitespace(pieces.view(pa.large_string()))
        distinct_pieces, indices = distinct(trimmed.view(pa.large_binary()))
        token_counts = np.fromiter(
            map(self._merger.count, distinct_pieces), np.int64, len(distinct_pieces)
        )
        return (
            segment_sums(
                token_counts[indices], np.searchsorted(starts, normalized.offsets)
            )
            + special_counts
        )

    def _normalized(self, text: str) -> str:
        if not text.isascii() and re.search(_NEEDS_NORMALIZER, text):
            normalize = self._normalizer.normalize_str
            text = re.sub(
                f".?{_NEEDS_NORMALIZER}+", lambda match: normalize(match[0]), text
            )
        return text.lower()

    def _kinds(self, texts: Texts) -> np.ndarray:
        """Classify each byte; the lead byte of a multibyte character gets that character's kind."""
        kinds = texts.translated(self._byte_kinds).copy()
        non_ascii = texts.data[texts.data >= 0x80].tobytes().decode()
        code_points = np.frombuffer(non_ascii.encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._wide_kinds[code_points] == CONTINUATION]
        ):
            self._wide_kinds[code_point] = self._kind_of(chr(code_point))
        kinds[texts.data >= 0xC0] = self._wide_kinds[code_points]
        return kinds

    def _kind_of(self, char: str) -> int:
        """Classify a character by pre-tokenizing two copies of it placed between two letters."""
        if char in _CONTRACTION_KINDS:
            return _CONTRACTION_KINDS[char]
        pieces = self._pre_tokenizer.pre_tokenize_str(f"a{char * 2}a")
        return {1: LETTER, 2: SPACE, 3: MARK, 4: DIGIT}[len(pieces)]


def parse_compilable_spec(tokenizer_json: str) -> dict:
    """Parse a tokenizer definition and validate that it can be compiled into transducers."""
    spec = json.loads(tokenizer_json)
    normalizers = (spec["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if (
        [step["type"] for step in normalizers] != NORMALIZERS
        or pre_tokenizers[0].get("pattern") != {"Regex": SPLIT_PATTERN}
        or not spec["model"].get("end_of_word_suffix")
    ):
        raise ParameterError(
            "only lower-casing BPE tokenizers with word ends can be compiled"
        )
    return spec


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level vocabulary code points (256 and up) to the unprintable bytes they encode."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {256 + i: byte for i, byte in enumerate(unprintable)}
