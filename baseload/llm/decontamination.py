"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The corpus and benchmark are normalised the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The automaton holds every sliding window (word
n-gram) of the benchmark's questions and answers. Each text is scanned once, and matches are mapped
back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from baseload.llm.tasks import derive_columns, apply_text_step
from baseload.llm.texts import Texts, Words, byte_class, merge_ranges
from baseload.parameters import ParameterError
from baseload.sources.scratch import measured

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WINDOW_WORDS = 10
MAX_PATTERN_BYTES = 4 << 20

_WORD_BYTES = byte_class(WORD_CHARACTER.encode())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hits array<struct<first_word: long, n_words: long, start: long, stop: long>>"
)


def build_benchmark_windows(
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    parts: Sequence[str] = ("text",),
) -> DataFrame:
    """Return distinct (`item_id`, normalised `window`) pairs; short texts yield a single window."""
    lowercased = translate("part", _UPPER, _UPPER.lower())
    last_start = greatest(size("words") - (window_words - 1), lit(1))
    windows = transform(
        sequence(lit(1), last_start),
        lambda start: array_join(F.slice("words", start, window_words), " "),
    )
    texts = array(*(col(part).cast("string") for part in parts))
    return (
        benchmark.select(col("item_id").cast("string"), explode(texts).alias("part"))
        .withColumn(
            "words", regexp_extract_all(lowercased, lit(f"{WORD_CHARACTER}+"), 0)
        )
        .where(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    parts: Sequence[str] = ("text",),
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (matched word count), `item_ids` (sorted strings) and `hits`.

    A hit is a maximal span of matched words, with `start` and `stop` as code point offsets into the
    original text. `parts` lists the benchmark's text columns, such as question and answer; windows
    never cross columns. The corpus is not shuffled. The automaton uses about 50 bytes of memory on
    each worker per byte of window text, so a benchmark larger than `max_pattern_bytes` is
    hash-partitioned across several automata, with one scan each and the same result.

    Null and empty texts have no words in either input, and texts are never truncated. Items with a
    null ID still match but are omitted from `item_ids`, and duplicate items count once. Each
    document row produces one output row, and either input may be empty. Other columns pass through
    unchanged, including nulls, unless their names collide with an output column.
    """
    if window_words < 1:
        raise ParameterError("a window needs at least one word")
    windows = build_benchmark_windows(benchmark, window_words, parts)
    (total_bytes,) = windows.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "window")))
    ).first()
    n_shards = max(1, -(-(total_bytes or 0) // max_pattern_bytes))
    shard_id = pmod(xxhash64("window", "item_id"), lit(n_shards))
    scanned = _scan_documents(documents, windows.where(shard_id == 0), ["text"])
    for shard in range(1, n_shards):
        input_cols = ["text", "item_ids", "hits"]
        scanned = _scan_documents(
            measured(scanned), windows.where(shard_id == shard), input_cols
        )
    return scanned


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    return apply_text_step(
        documents,
        lambda df: find_contamination(df, benchmark, **options).where("n_hit = 0"),
    )


def _scan_documents(
    documents: DataFrame, windows: DataFrame, input_cols: list[str]
) -> DataFrame:
    automaton = documents.sparkSession.sparkContext.broadcast(_build_automaton(windows))
    return derive_columns(
        documents,
        lambda *columns: _find_matches(automaton.value, *columns),
        _CONTAMINATION_SCHEMA,
        input_cols,
    )


def _build_automaton(windows: DataFrame) -> ahocorasick.Automaton | None:
    """Build an automaton that maps space-padded window bytes to their word count and item IDs."""
    automaton = ahocorasick.Automaton()
    for item_id, window in windows.collect():
        pattern = f" {window} ".encode().decode("latin-1")
        if pattern not in automaton:
            automaton.add_word(pattern, (window.count(" ") + 1, []))
        if item_id is not None:
            automaton.get(pattern)[1].append(item_id)
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _find_matches(
    automaton: ahocorasick.Automaton | None,
    column: pa.Array,
    previous_items: pa.Array | None = None,
    previous_hits: pa.Array | None = None,
) -> tuple:
    """Scan each text and merge its matches with those from previous scans."""
    texts = Texts.of(column)
    words = texts.lowered().words(_WORD_BYTES)
    normalised = words.spaced()
    haystack = " " + normalised.data.tobytes().decode("latin-1")
    row_offsets = normalised.offsets[words.firsts].tolist()
    items = [[]] * len(column) if previous_items is None else previous_items.to_pylist()
    hits = [[]] * len(column) if previous_hits is None else previous_hits.to_pylist()
    for row in range(len(column) if automaton else 0):
        matches = list(
            automaton.iter(haystack[row_offsets[row] : row_offsets[row + 1] + 1])
        )
        if not matches:
            continue
        end_offsets, entries = zip(*matches, strict=True)
        end_words = (
            np.searchsorted(normalised.offsets, np.add(end_offsets, row_offsets[row]))
            - words.firsts[row]
        )
        spans = [
            (end - length, end)
            for end, (length, _) in zip(end_words, entries, strict=True)
        ]
        spans += [
            (hit["first_word"], hit["first_word"] + hit["n_words"]) for hit in hits[row]
        ]
        hits[row] = _to_original_spans(
            texts, words, row, *merge_ranges(*np.array(spans).T)
        )
        items[row] = sorted(
            set(items[row]).union(*(item_ids for _, item_ids in entries))
        )
    n_hit = [sum(hit["n_words"] for hit in row_hits) for row_hits in hits]
    return np.diff(words.firsts), n_hit, items, hits


def _to_original_spans(
    texts: Texts, words: Words, row: int, start_words: np.ndarray, end_words: np.ndarray
) -> list[dict]:
    """Map word spans to code point offsets in the original, unnormalised text."""
    byte_offset = texts.offsets[row]
    word_offset = words.firsts[row]
    char_starts = byte_offset + np.flatnonzero(
        texts.data[byte_offset : texts.offsets[row + 1]] >> 6 != 0b10
    )
    starts = np.searchsorted(char_starts, words.starts[word_offset + start_words])
    stops = np.searchsorted(char_starts, words.ends[word_offset + end_words - 1])
    return [
        dict(zip(("first_word", "n_words", "start", "stop"), hit, strict=True))
        for hit in np.column_stack(
            [start_words, end_words - start_words, starts, stops]
        ).tolist()
    ]
