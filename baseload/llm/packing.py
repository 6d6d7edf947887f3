"""Best-fit decreasing bin packing of tokenized documents into training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from baseload.llm import token_ids
from baseload.llm.tasks import Batches, map_batches, slice_batches
from baseload.llm.texts import Texts, concat_ranges
from baseload.parameters import ParameterError

DOCUMENTS_PER_GROUP = 10_000

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class OpenWindows:
    """Partially filled context windows, stored in a segment tree indexed by remaining capacity.

    Each node records whether any leaf below it holds a window, so a best-fit lookup takes
    O(log capacity) steps regardless of the number of open windows.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit window, opening one if needed. Return (window, offset)."""
        remaining = self._tightest(length)
        if remaining is None:
            window, remaining = self.opened, self._capacity
            self.opened += 1
        else:
            window = self._windows[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._windows[remaining - length].append(window)
            self._refresh(remaining - length)
        return window, self._capacity - remaining

    def _tightest(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        occupied = bool(self._windows[remaining])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            node, occupied = node // 2, occupied or self._occupied[node ^ 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int = 0,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Tokenize `text`, append `eos_id`, and assign each piece to a sequence and offset.

    Returns `doc_id`, `start` (in the document), `length`, `doc_tokens`, `ids` (little-endian
    unsigned 32-bit integers), `sequence_id` and `offset` (in the sequence). Only documents longer
    than `capacity` are split, into full windows plus a remainder. Pieces are hash-partitioned into
    groups of about `documents_per_group` documents and each group is packed independently, so the
    result does not depend on the cluster or the input row order.

    Null or empty text produces only the EOS token, and documents are never truncated. All rows are
    packed, including duplicates and rows with null or non-unique ids. Pieces of equal length are
    ordered by id, start and content. Other columns are ignored, and empty input produces an empty
    result.
    """
    if capacity < 1 or documents_per_group < 1:
        raise ParameterError("the capacity and the group size must be positive")
    n_groups = max(1, -(-documents.count() // documents_per_group))
    return pack_pieces(
        split_into_pieces(documents, tokenizer_path, capacity, eos_id),
        capacity,
        n_groups,
    )


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens plus any remainder."""
    tokenizer_def = token_ids.broadcast_tokenizer(
        documents.sparkSession, tokenizer_path
    )

    def tokenize_and_split(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", token_ids.SLICE_BYTES):
            ids, bounds = token_ids.encode(tokenizer_def.value, batch["text"], eos_id)
            doc_tokens = np.diff(bounds)
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            piece_bounds = np.r_[bounds[doc_idx] + starts, len(ids)]
            id_bytes = Texts(ids.view(np.uint8), piece_bounds * ids.itemsize).to_arrow()
            yield batch["doc_id"].take(doc_idx), starts, np.diff(
                piece_bounds
            ), doc_tokens[doc_idx], id_bytes

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_batches(texts, tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, n_groups: int) -> DataFrame:
    """Pack each group by best-fit decreasing, streaming over pieces sorted by Spark."""

    def assign_sequences(batches: Batches) -> Iterator[list]:
        current_group, windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            rows = zip(
                batch["group"].to_pylist(), batch["length"].to_pylist(), strict=True
            )
            for group, length in rows:
                if group != current_group:
                    current_group = group
                    windows = OpenWindows(capacity)
                window, offset = windows.place(length)
                sequence_ids.append(window * n_groups + group)
                offsets.append(offset)
            yield *batch.drop_columns("group").columns, sequence_ids, offsets

    group = pmod(xxhash64("doc_id", "start", "ids"), lit(n_groups))
    sorted_pieces = (
        pieces.select("doc_id", "start", "length", "doc_tokens", "ids")
        .withColumn("group", group.cast("int"))
        .repartitionById(n_groups, "group")
        .sortWithinPartitions(
            "group", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return map_batches(
        sorted_pieces,
        assign_sequences,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's `ids` (padded to `capacity`), `n_tokens`, `doc_ids` and `offsets`."""
    padding = lit(np.full(capacity, pad_id, token_ids.ID_TYPE).tobytes())
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    n_bytes = capacity * token_ids.ID_TYPE.itemsize
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            substring(concat(concatenated, padding), 1, n_bytes).alias("ids"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
