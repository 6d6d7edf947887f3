"""SimHash near-duplicate detection using an exact, tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared exhaustively, by
XOR and popcount, unless their popcounts differ by more than the Hamming radius. Such tiles cannot
contain a match, so the pair is never generated.

That pruning only saves about half of the O(n^2) comparisons, so fingerprints are first hashed into
buckets (the `sheet` column), once for each of a few bit masks, and each bucket is tiled separately.
Fingerprints within the radius agree under at least one mask and share a bucket: no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from baseload.llm.components import connected_components, spanning_edges
from baseload.llm.tasks import Batches, derive_columns, map_batches
from baseload.llm.texts import NOT_SPACE, Texts, concat_ranges
from baseload.operators.joins import join_lookup
from baseload.parameters import ParameterError
from baseload.sources.scratch import measured

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BUCKET_SIZE = 8192
TILE_SIZE = 2048

_BITS = 64
_MAX_BUFFERED_EDGES = 1 << 20
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Replace `text` with `fingerprint`, the bits set in over half of its shingles' XXH64 hashes.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a
    shingle counts as one shingle. Null texts and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ParameterError("a shingle needs at least one word")
    simhash_fn = partial(_simhash_batch, shingle_words=shingle_words)
    return derive_columns(documents, simhash_fn, "fingerprint long", keep_sources=False)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group documents into connected components of fingerprints at most `radius` bits apart.

    Returns `doc_id`, `fingerprint` and `component_id`, the minimum id in the component.

    Texts are never truncated, and those without words, including nulls, form one group. Every input
    row produces one output row, including duplicates. A row with a null id still connects others
    but never supplies the `component_id`, which is null if the group has only null ids. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = measured(
        compute_fingerprints(documents.select("doc_id", "text"), shingle_words)
    )
    members = measured(_with_component_roots(fingerprints, "doc_id", radius))
    component_ids = members.groupBy("root").agg(F.min("least").alias("component_id"))
    components = join_lookup(members, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, components, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `group_near_duplicates`.

    The row with the smallest `doc_id` is kept. Null ids sort last and ties are broken by text hash.
    Among rows with the same id and text, the choice is arbitrary.
    """
    join_keys = ["id_hash", "text_hash"]
    hashes = [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]
    rank = struct(isnull("doc_id").alias("unnamed"), "doc_id", *hashes).alias("rank")
    fingerprints = measured(
        compute_fingerprints(documents.select("text", rank), shingle_words)
    )
    min_ranks = (
        _with_component_roots(fingerprints, "rank", radius)
        .groupBy("root")
        .agg(F.min("least").alias("rank"))
    )
    # Drop exact duplicates first. The keys are never null, so the join reuses that text shuffle.
    deduped_df = documents.select(
        *hashes, struct("*").alias("document")
    ).dropDuplicates(join_keys)
    return deduped_df.join(min_ranks.select("rank.*"), join_keys, "left_semi").select(
        "document.*"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int = BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) transitively linking distinct fingerprints within `radius` bits."""
    if not 0 <= radius < _BITS:
        raise ParameterError(f"the radius must be from 0 to {_BITS - 1}")
    pairs = find_candidate_tile_pairs(
        _build_tiles(fingerprints, radius, bucket_size, tile_size), radius
    )
    return map_batches(pairs, partial(_compare_tiles, radius=radius), "a long, b long")


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs in each bucket whose popcounts differ by at most `radius`."""
    probe_df = (
        tiles.withColumn("other_ones", explode(sequence("ones", col("ones") + radius)))
        .withColumn("other_part", expr("explode(sequence(0, parts - 1))"))
        .where("other_ones > ones OR other_part >= part")
        .selectExpr(
            "sheet", "other_ones AS ones", "other_part AS part", "tile AS first_tile"
        )
    )
    return probe_df.join(tiles, ["sheet", "ones", "part"]).select("first_tile", "tile")


def build_bucket_masks(
    n_fingerprints: int, radius: int, bucket_size: int = BUCKET_SIZE
) -> list[int]:
    """Build signed 64-bit masks such that any `radius` bits are excluded by at least one mask.

    The bits are split into ranges, and each mask omits `radius` of them. More ranges produce more
    masks, but the masks are wider, which keeps buckets small on a larger corpus. The number of
    ranges is chosen to minimize the estimated number of comparisons.
    """

    def estimate_comparisons(n_ranges: int) -> int:
        mask_bits = _BITS * (n_ranges - radius) // n_ranges
        return comb(n_ranges, radius) * max(bucket_size, n_fingerprints >> mask_bits)

    n_ranges = min(range(radius + 1, _BITS + 1), key=estimate_comparisons)
    bounds = (_BITS * n // n_ranges for n in range(n_ranges + 1))
    bit_ranges = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(bit_ranges, n_ranges - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_component_roots(
    fingerprints: DataFrame, rank_col: str, radius: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum rank (`least`) and component `root`."""
    distinct_df = measured(
        fingerprints.groupBy("fingerprint").agg(F.min(rank_col).alias("least"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), radius)
    )
    joined_df = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _build_tiles(
    fingerprints: DataFrame, radius: int, bucket_size: int, tile_size: int
) -> DataFrame:
    """Tile by bucket and popcount, splitting skewed buckets to cap tiles at about `tile_size`."""
    n_fingerprints = fingerprints.count()
    n_buckets = max(1, n_fingerprints // bucket_size)
    masked = map(
        col("fingerprint").bitwiseAND,
        build_bucket_masks(n_fingerprints, radius, bucket_size),
    )
    bucket_ids = [
        n * n_buckets + pmod(xxhash64(bits), n_buckets) for n, bits in enumerate(masked)
    ]
    bucketed_df = fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(array(*bucket_ids)).alias("sheet"),
    )
    skewed_buckets = (
        bucketed_df.groupBy("sheet", "ones")
        .count()
        .groupBy("sheet")
        .agg(ceil(F.max("count") / tile_size).alias("parts"))
        .where("parts > 1")
    )
    return measured(
        join_lookup(bucketed_df, skewed_buckets, "sheet")
        .fillna({"parts": 1})
        .groupBy(
            "sheet", "ones", "parts", expr("pmod(xxhash64(fingerprint), parts) AS part")
        )
        .agg(collect_list("fingerprint").alias("tile"))
    )


def _compare_tiles(
    batches: Batches, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare tile pairs, reducing the matches to spanning edges before the task emits them."""
    edges, n_buffered = [], 0
    for batch in batches:
        for pair in zip(*batch.columns, strict=True):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            edges.append(
                np.stack([left[matches // len(right)], right[matches % len(right)]])
            )
            n_buffered += len(matches) + 1
            if n_buffered >= _MAX_BUFFERED_EDGES:
                yield spanning_edges(*np.hstack(edges).view(np.int64))
                edges, n_buffered = [], 0
    if edges:
        yield spanning_edges(*np.hstack(edges).view(np.int64))


def _simhash_batch(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Texts.of(column).lowered().words(NOT_SPACE)
    normalized = words.spaced()
    n_words = np.diff(words.firsts)
    length = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - length + 1, 0)
    row = np.repeat(np.arange(len(column)), n_shingles)
    first_word = concat_ranges(words.firsts[:-1], n_shingles)
    starts = normalized.offsets[first_word]
    stops = normalized.offsets[first_word + length[row]] - 1
    shingles = map(
        normalized.data.tobytes().__getitem__,
        map(slice, starts.tolist(), stops.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_word)
    )
    bit_counts = [
        np.bincount(256 * row + byte, minlength=256 * len(column)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]
