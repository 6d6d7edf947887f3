"""Exact substring deduplication across documents, using a distributed suffix array.

1. Sampled splitters range-partition the suffixes into buckets of bounded size. Keys compare by
   leading bytes, then document and position, so even copies of a single passage are spread across
   buckets.
2. Each bucket is sorted with multikey quicksort. Duplicates are found from the longest common
   prefix (LCP) of adjacent suffixes.
3. A match can only cross into another bucket through a prefix it shares with the splitter between
   them. Those few windows are compared across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from baseload.llm.multikey import common_prefix_lengths, multikey_quicksort
from baseload.llm.suffixes import SuffixFormat
from baseload.llm.tasks import (
    Batches,
    derive_columns,
    map_batches,
    map_groups,
    releasing_shuffles,
)
from baseload.llm.texts import (
    Texts,
    merge_ranges,
    segment_ids,
    concat_ranges,
    prefix_sums,
    segment_sums,
)
from baseload.operators.joins import join_lookup
from baseload.parameters import ParameterError
from baseload.sources.scratch import measured

MATCH_BYTES = 50

_SAMPLES_PER_BUCKET = 64
_SAMPLE_WINDOWS = 256
_PACKED_SUFFIXES_SCHEMA = "bucket int, numbers binary, text binary"
_DOCUMENT_KEY = ["doc_id", "variant"]
_SPANS_SCHEMA = "doc_id long, variant long, start int, stop int, undecided binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: int, stop: int>>, kept binary"


@dataclass(frozen=True)
class SizingConfig:
    """Partitioning and shuffle settings. They do not affect the result."""

    bucket_suffixes: int = 200_000
    """Target suffixes per bucket. Each takes ~600 bytes in a task; expect one per ~16 text bytes."""
    fan_out: int = 512
    """Maximum number of bucket ranges that one task writes to."""
    buckets_per_pass: int = 512 * 512
    """Maximum number of splitters broadcast per pass. Each pass scans the corpus once."""

    def __post_init__(self) -> None:
        if min(self.bucket_suffixes, self.fan_out - 1, self.buckets_per_pass) < 1:
            raise ParameterError(f"{self} leaves no room for any suffix")

    def widths(self, n_buckets: int) -> list[int]:
        """Return the number of buckets per range for each shuffle needed to reach `n_buckets`."""
        n_shuffles = next(n for n in count(1) if self.fan_out**n >= n_buckets)
        min_fan_out = next(n for n in count(1) if n**n_shuffles >= n_buckets)
        return [min_fan_out**remaining for remaining in reversed(range(n_shuffles))]

    def pass_size(self, n_buckets: int) -> int:
        """Return buckets per pass: at most 1/n of the total for n shuffles, to bound disk usage."""
        return min(self.buckets_per_pass, -(-n_buckets // len(self.widths(n_buckets))))


DEFAULT_SIZING = SizingConfig()


def remove_duplicate_substrings(
    documents: DataFrame,
    match_bytes: int = MATCH_BYTES,
    sizing: SizingConfig = DEFAULT_SIZING,
) -> DataFrame:
    """Remove every substring of `match_bytes` that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, `n_removed`, `spans` (the maximal removed UTF-8 byte ranges) and
    `kept`, which is binary because a span may split a character. Matches are evaluated against the
    original input, and repeats within a document are kept. The result is exact for any sample.

    Null and empty texts produce an empty `kept`, and texts are never truncated. Rows with a null id
    are excluded from matching and left intact. Every input row produces one output row. Rows that
    share an id are not deduplicated against each other, and each is evaluated on its own text.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    keyed_df, distinct_df = assign_variants(texts)
    spans = find_duplicate_spans(distinct_df, match_bytes, sizing)
    doc_spans = spans.groupBy(_DOCUMENT_KEY).agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    joined_df = join_lookup(keyed_df, doc_spans, _DOCUMENT_KEY).drop("variant")
    return derive_columns(
        joined_df, _remove_spans, _RESULT_SCHEMA, ["text", "spans"], keep_sources=False
    )


def assign_variants(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a `variant` column that distinguishes texts sharing an id.

    Returns all rows, and the distinct rows with a non-null id. The variant is the text hash for
    duplicate ids and otherwise 0, which compresses away in the shuffle. Duplicate rows would
    produce identical suffixes that no splitter could separate.
    """
    duplicate_ids = measured(texts.groupBy("doc_id").count().where("count > 1"))
    is_unique = isnull("count")
    variant = when(is_unique, 0).otherwise(xxhash64("text"))
    keyed_df = join_lookup(texts, duplicate_ids, "doc_id").withColumn(
        "variant", variant
    )
    unique_df = keyed_df.where(is_unique & isnotnull("doc_id"))
    return keyed_df.drop("count"), unique_df.union(
        keyed_df.where(~is_unique).distinct()
    ).drop("count")


def find_duplicate_spans(
    texts: DataFrame, match_bytes: int, sizing: SizingConfig
) -> DataFrame:
    """Find the [`start`, `stop`) ranges to remove per `doc_id` and `variant`. They may overlap."""
    layout = SuffixFormat(match_bytes)
    chunks = texts.withColumn("base", lit(0))
    splitters = sample_splitters(texts, layout, sizing.bucket_suffixes)
    pass_results = []
    for bounds in _bounds_by_pass(
        splitters, layout, sizing.pass_size(splitters.count() + 1)
    ):
        with releasing_shuffles(texts.sparkSession):
            pass_results.append(
                measured(_shuffle_and_scan_buckets(chunks, layout, bounds, sizing))
            )
    spans = reduce(DataFrame.union, pass_results)
    boundary_spans = spans.where("undecided IS NOT NULL")
    min_doc_ids = boundary_spans.groupBy("undecided").agg(
        F.min("doc_id").alias("first_id")
    )
    resolved_spans = join_lookup(boundary_spans, min_doc_ids, "undecided").where(
        "doc_id > first_id"
    )
    return (
        spans.where("undecided IS NULL")
        .union(resolved_spans.drop("first_id"))
        .drop("undecided")
    )


def sample_splitters(
    texts: DataFrame, layout: SuffixFormat, bucket_suffixes: int
) -> DataFrame:
    """Sample short text chunks and pick evenly spaced `key`s from their sorted suffixes."""
    sample_interval = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)
    base_offsets = F.filter(
        sequence(lit(0), length("text"), lit(_SAMPLE_WINDOWS)),
        lambda offset: pmod(xxhash64("doc_id", offset), sample_interval) == 0,
    )
    chunk = substring("text", col("base") + 1, _SAMPLE_WINDOWS + layout.match_bytes - 1)
    chunks = (
        texts.select(*_DOCUMENT_KEY, col("text").cast("binary"))
        .withColumn("base", explode(base_offsets))
        .withColumn("text", chunk)
    )

    def generate_keys(batches: Batches) -> Iterator[list]:
        for entries in _generate_entries(batches, layout):
            yield [[entry.tobytes() for entry in entries]]

    sample_df = measured(map_batches(chunks, generate_keys, "key binary"))
    stride = bucket_suffixes // sample_interval
    ranked_df = sample_df.orderBy("key").withColumn(
        "rank", monotonically_increasing_id()
    )
    return measured(
        ranked_df.where(col("rank") % (1 << 33) % stride == 0).select("key")
    )


def _bounds_by_pass(
    splitters: DataFrame, layout: SuffixFormat, pass_size: int
) -> Iterator[bytes]:
    """Yield the concatenated bucket boundary keys for each pass, including both outer bounds."""
    lower_bound = bytes(layout.dtype.itemsize)
    while True:
        rows = (
            splitters.where(col("key") > lower_bound)
            .orderBy("key")
            .limit(pass_size)
            .collect()
        )
        bounds = [lower_bound, *(bytes(key) for (key,) in rows)]
        if len(rows) < pass_size:
            yield b"".join([*bounds, b"\xff" * len(lower_bound)])
            return
        yield b"".join(bounds)
        lower_bound = bounds[-1]


def _shuffle_and_scan_buckets(
    chunks: DataFrame, layout: SuffixFormat, bounds: bytes, sizing: SizingConfig
) -> DataFrame:
    """Shuffle the suffixes within `bounds` into buckets and find the duplicates in each.

    Suffixes are shuffled in compressed blocks. To keep blocks large, each task writes to at most
    `fan_out` bucket ranges. If there are more buckets than that, another shuffle splits each range.
    """
    bounds_bc = chunks.sparkSession.sparkContext.broadcast(bounds)
    n_buckets = len(layout.as_keys(bounds)) - 1

    def partition_entries(
        read_entries: Callable, width: int, batches: Batches
    ) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        pack_blocks = partial(
            addressed_parcels,
            layout,
            layout.as_keys(bounds_bc.value),
            width,
            partition_id,
        )
        buffer, n_buffered = [], 0
        for entries in read_entries(batches, layout):
            buffer.append(entries)
            n_buffered += len(entries)
            if n_buffered >= sizing.bucket_suffixes:
                yield pack_blocks(np.concatenate(buffer, dtype=layout.dtype))
                buffer, n_buffered = [], 0
        if buffer:
            yield pack_blocks(np.concatenate(buffer, dtype=layout.dtype))

    def scan_bucket(blocks: pa.Table) -> tuple:
        entries = np.concatenate(
            list(_unpack_entries(blocks.to_batches(), layout)), dtype=layout.dtype
        )
        bucket = blocks["bucket"][0].as_py()
        bucket_bounds = layout.as_bytes(
            layout.as_keys(bounds_bc.value)[bucket : bucket + 2]
        )
        return _find_bucket_duplicates(layout, entries, bucket_bounds)

    stage_df, read_entries = chunks, _generate_entries
    for width in sizing.widths(n_buckets):
        blocks = map_batches(
            stage_df,
            partial(partition_entries, read_entries, width),
            _PACKED_SUFFIXES_SCHEMA,
        )
        stage_df, read_entries = (
            blocks.repartitionById(n_buckets, "bucket"),
            _unpack_entries,
        )
    return map_groups(stage_df, "bucket", scan_bucket, _SPANS_SCHEMA)


def _generate_entries(batches: Batches, layout: SuffixFormat) -> Iterator[np.ndarray]:
    for batch in batches:
        source_columns = (batch[name].to_numpy() for name in (*_DOCUMENT_KEY, "base"))
        yield from layout.entries(Texts.of(batch["text"]), *source_columns)


def _unpack_entries(batches: Batches, layout: SuffixFormat) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from map(
            layout.unpack, batch["numbers"].to_pylist(), batch["text"].to_pylist()
        )


def addressed_parcels(
    layout: SuffixFormat,
    bounds: np.ndarray,
    width: int,
    partition_id: int,
    entries: np.ndarray,
) -> tuple:
    """Pack one block per non-empty range of `width` buckets, routed to one partition in the range.

    The target within a range depends only on the source `partition_id`, so routing is deterministic
    even if a task is retried after executor loss and receives its rows in a different order.
    """
    range_starts = np.r_[0 : len(bounds) - 1 : width, len(bounds) - 1]
    range_ids = (
        np.searchsorted(bounds[range_starts], layout.as_keys(entries), side="right") - 1
    )
    order = np.argsort(range_ids, kind="stable")
    offsets = np.searchsorted(range_ids[order], np.arange(len(range_starts)))
    nonempty = np.flatnonzero(np.diff(offsets))
    compressor = zstandard.ZstdCompressor(level=1)
    packed = [
        layout.pack(entries.take(order[offsets[n] : offsets[n + 1]]), compressor)
        for n in nonempty
    ]
    numbers = [pair[0] for pair in packed]
    texts = [pair[1] for pair in packed]
    return (
        range_starts[nonempty] + partition_id % np.diff(range_starts)[nonempty],
        numbers,
        texts,
    )


def _find_bucket_duplicates(
    layout: SuffixFormat, entries: np.ndarray, bounds: np.ndarray
) -> tuple:
    """Return a bucket's confirmed duplicate spans and the windows needing a cross-bucket check."""
    order, runs, lcp = _sort_into_runs(
        layout.as_bytes(entries)[:, : layout.content_bytes]
    )
    doc_ids, positions = (
        entries[name][order].astype(np.int64) for name in ("doc_id", "position")
    )
    heads = entries.take(order[runs[:-1]])
    run_ids = segment_ids(runs)
    min_doc_ids = np.minimum.reduceat(doc_ids, runs[:-1])

    # A window is identified by its bytes after the anchor; a duplicate's suffix must share them all.
    splitters = bounds[:, : layout.match_bytes]
    boundary_lcp = np.maximum(
        *(common_prefix_lengths(heads["after"], splitter) for splitter in splitters)
    )
    max_after = np.minimum(
        np.max([lcp[:-1], lcp[1:], boundary_lcp], axis=0), heads["n_after"]
    )
    min_after = layout.match_bytes - heads["n_before"].astype(np.int64)
    counts = np.maximum(max_after - min_after + 1, 0)
    head_idx = np.repeat(np.arange(len(heads)), counts)
    n_after = concat_ranges(min_after, counts)
    is_duplicate = np.zeros(len(head_idx), bool)
    # Near-duplicates can produce many windows per entry, so process them in batches to bound memory.
    n_batches = len(head_idx) // len(entries) + 1
    for batch_id in range(n_batches):
        selected = np.flatnonzero(n_after % n_batches == batch_id)
        windows = layout.windows(heads, head_idx[selected], n_after[selected])
        is_duplicate[selected] = _has_earlier_duplicate(
            windows, min_doc_ids[head_idx[selected]]
        )

    # All windows of an entry cover its anchor, so its duplicate windows merge into a single span.
    before, after = np.zeros((2, len(heads)), np.int64)
    np.maximum.at(
        before, head_idx[is_duplicate], layout.match_bytes - n_after[is_duplicate]
    )
    np.maximum.at(after, head_idx[is_duplicate], n_after[is_duplicate])
    is_copy = doc_ids > min_doc_ids[run_ids]
    starts = positions - np.where(is_copy, heads["n_before"][run_ids], before[run_ids])
    stops = positions + np.where(is_copy, heads["n_after"][run_ids], after[run_ids])
    confirmed = np.flatnonzero(stops > starts)

    unresolved = np.flatnonzero(~is_duplicate & (n_after <= boundary_lcp[head_idx]))
    originals = np.flatnonzero(~is_copy)
    lo, hi = (
        np.searchsorted(originals, runs[head_idx[unresolved] + n]) for n in (0, 1)
    )
    source_idx, unresolved = originals[concat_ranges(lo, hi - lo)], np.repeat(
        unresolved, hi - lo
    )
    ends = positions[source_idx] + n_after[unresolved]
    windows = layout.windows(heads, head_idx[unresolved], n_after[unresolved])
    contents = Texts(
        windows.ravel(), np.arange(len(windows) + 1) * layout.match_bytes
    ).to_arrow()
    output_idx = order[np.r_[confirmed, source_idx]]
    return (
        *(entries[name][output_idx].astype(np.int64) for name in _DOCUMENT_KEY),
        np.r_[starts[confirmed], ends - layout.match_bytes],
        np.r_[stops[confirmed], ends],
        pa.concat_arrays([pa.nulls(len(confirmed), contents.type), contents]),
    )


def _sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, the boundaries of equal-key runs and the LCP at each boundary."""
    order = multikey_quicksort(keys)
    sorted_keys = keys.take(order, axis=0)
    lcp = np.r_[0, common_prefix_lengths(sorted_keys[1:], sorted_keys[:-1]), 0]
    runs = np.flatnonzero(lcp < keys.shape[1])
    return order, runs, lcp[runs]


def _has_earlier_duplicate(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.zeros(len(windows), bool)
    if len(windows):
        order, runs, _ = _sort_into_runs(windows)
        is_duplicate[order] = (
            doc_ids[order]
            > np.minimum.reduceat(doc_ids[order], runs[:-1])[segment_ids(runs)]
        )
    return is_duplicate


def _remove_spans(column: pa.Array, spans: pa.Array) -> tuple:
    """Merge each text's spans and remove the bytes they cover."""
    texts = Texts.of(column)
    n_bytes = np.diff(texts.offsets)
    row = np.repeat(
        np.arange(len(column)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        np.minimum(end.to_numpy(), n_bytes[row]) for end in spans.flatten().flatten()
    )
    # Leave a one-byte gap between texts so that spans from adjacent rows are not merged.
    padded_offsets = texts.offsets + np.arange(len(column) + 1)
    nonempty = starts < stops
    starts, stops = merge_ranges(
        (padded_offsets[row] + starts)[nonempty],
        (padded_offsets[row] + stops)[nonempty],
    )
    bounds = np.searchsorted(starts, padded_offsets)
    row = segment_ids(bounds)
    n_removed = segment_sums(stops - starts, bounds)
    edges = np.r_[
        0, np.column_stack([starts - row, stops - row]).ravel(), len(texts.data)
    ]
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    deduped_texts = Texts(texts.data[keep_mask], prefix_sums(n_bytes - n_removed))
    merged = pa.StructArray.from_arrays(
        [starts - padded_offsets[row], stops - padded_offsets[row]], ["start", "stop"]
    )
    return (
        n_bytes,
        n_removed,
        pa.ListArray.from_arrays(bounds, merged),
        deduped_texts.to_arrow(),
    )
