"""Storage for a tokenized corpus as Simple-8b files sorted by document id, with a manifest.

A file is a sequence of little-endian 64-bit words: the magic number, seven section lengths, and the
sections. The sections hold the document ids, their token offsets, and the five fields of
`simple8b.EncodedIds`. Documents with a null id come first and have no entry in the first section.

Each task attempt writes uniquely named files, and only files listed in the manifest are read.
Spark commits the manifest, so an executor failure cannot drop or duplicate a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from baseload.llm import simple8b, token_ids
from baseload.llm.tasks import Batches, map_batches, slice_batches
from baseload.llm.texts import Texts, prefix_sums
from baseload.sources.files import Folder

MAGIC = b"S8BTOK01"
TOKENS_PER_FILE = 1 << 21
FILES_PER_TASK = 8

_TIEBREAK_CHARS = 64
_NUM_SECTIONS = 2 + len(simple8b.EncodedIds._fields)
_MANIFEST_SCHEMA = (
    "file string, shard int, start_in_shard long, n_documents long, n_tokens long"
)


class TokenFile(NamedTuple):
    """The contents of one token file; document `i` spans tokens `bounds[i]:bounds[i + 1]`."""

    doc_ids: pa.Array
    bounds: np.ndarray
    coded: simple8b.EncodedIds

    def to_bytes(self) -> bytes:
        """Serialize to the on-disk format."""
        sections = [self.doc_ids.drop_null().to_numpy(), self.bounds, *self.coded]
        lengths = np.array([len(section) for section in sections])
        return b"".join(
            [MAGIC, *(part.astype("<u8").data for part in [lengths, *sections])]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenFile:
        """Return a view of a serialized, possibly memory-mapped file, rejecting malformed input."""
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        words = np.frombuffer(content, "<u8", offset=len(MAGIC))
        section_offsets = prefix_sums(words[:_NUM_SECTIONS].astype(np.int64))
        if section_offsets[-1] != len(words) - _NUM_SECTIONS:
            raise ValueError("the token file is not as long as its header says")
        non_null_ids, offsets, *encoded = np.split(
            words[_NUM_SECTIONS:], section_offsets[1:-1]
        )
        null_ids = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
        doc_ids = pa.concat_arrays([null_ids, pa.array(non_null_ids.view("<i8"))])
        return cls(doc_ids, offsets.view("<i8"), simple8b.EncodedIds(*encoded))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids of the documents at indices `[start, stop)` in this file."""
        ids = simple8b.decode(
            self.coded, int(self.bounds[start]), int(self.bounds[stop])
        )
        return ids.astype(token_ids.ID_TYPE)


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    location: str,
    eos_id: int = 0,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize `text`, append `eos_id`, and write the ids to a new location, sorted by `doc_id`.

    The location must be accessible to PyArrow from all executors. Files roll over shortly after
    `tokens_per_file` tokens, but never mid-document, regardless of length. A null or empty text
    produces only `eos_id`. Null ids sort first, ties are broken by text, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty manifest.
    """
    tokenizer_broadcast = token_ids.broadcast_tokenizer(
        documents.sparkSession, tokenizer_path
    )
    tokens_uri = Folder(documents.sparkSession, f"{location}/tokens").uri

    def write_partition(batches: Batches) -> Iterator[list]:
        file_system, path = _open(tokens_uri)
        shard = TaskContext.get().partitionId()
        attempt_id = uuid4().hex[:12]
        offset = 0
        for file_idx, file in enumerate(
            _build_token_files(
                batches, tokenizer_broadcast.value, eos_id, tokens_per_file
            )
        ):
            file_name = f"{shard:06d}-{file_idx:05d}-{attempt_id}.s8b"
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                stream.write(file.to_bytes())
            yield [file_name], [shard], [offset], [len(file.doc_ids)], file.bounds[-1:]
            offset += int(file.bounds[-1])

    # The text prefix lets range partitioning split rows with the same id; the sort uses full text.
    sorted_df = (
        documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        .repartitionByRange("doc_id", substring("text", 1, _TIEBREAK_CHARS))
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{location}/manifest"
    )


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per corpus file, with its global token offset in `start`."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    shard_totals_df = manifest_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("in_shard")
    )
    shard_offset = F.sum("in_shard").over(Window.orderBy("shard")) - col("in_shard")
    return manifest_df.join(
        shard_totals_df.select("shard", shard_offset.alias("before")), "shard"
    ).selectExpr("file", "before + start_in_shard AS start", "n_documents", "n_tokens")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is binary, with a little-endian unsigned 32-bit integer per token.
    """
    tokens_uri = Folder(spark, f"{location}/tokens").uri

    def read_partition(batches: Batches) -> Iterator[list]:
        file_system, path = _open(tokens_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_stream(f"{path}/{entry['file']}") as stream:
                file = TokenFile.from_bytes(stream.read())
            ids = file.ids(0, len(file.doc_ids))
            packed = Texts(ids.view(np.uint8), file.bounds * ids.itemsize).to_arrow()
            yield file.doc_ids, entry["start"] + file.bounds[:-1], np.diff(
                file.bounds
            ), packed

    num_files = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest").count()
    )
    num_partitions = max(
        num_files // FILES_PER_TASK,
        min(num_files, spark.sparkContext.defaultParallelism),
        1,
    )
    manifest_df = read_manifest(spark, location).repartition(num_partitions)
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _build_token_files(
    batches: Batches, tokenizer_json: str, eos_id: int, tokens_per_file: int
) -> Iterator[TokenFile]:
    """Tokenize batches and buffer them into files of about `tokens_per_file` tokens."""
    buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush() -> TokenFile:
        doc_ids, ids, lengths = zip(*buffer, strict=True)
        buffer.clear()
        offsets = prefix_sums(np.concatenate(lengths))
        return TokenFile(
            pa.concat_arrays(doc_ids), offsets, simple8b.encode(np.concatenate(ids))
        )

    for batch in slice_batches(
        batches, "text", min(token_ids.SLICE_BYTES, 2 * tokens_per_file)
    ):
        ids, offsets = token_ids.encode(tokenizer_json, batch["text"], eos_id)
        buffer.append((batch["doc_id"], ids, np.diff(offsets)))
        if sum(len(ids) for _, ids, _ in buffer) >= tokens_per_file:
            yield flush()
    if buffer:
        yield flush()


def _open(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
