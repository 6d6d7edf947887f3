"""Token counting with a tokenizer compiled into finite-state transducers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from baseload.llm.tasks import derive_columns
from baseload.llm.texts import Texts, decode_strings
from baseload.llm.token_ids import SLICE_BYTES, broadcast_tokenizer
from baseload.llm.transducers import CompiledTokenizer, parse_compilable_spec


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `text` with `n_bytes` (UTF-8) and `n_tokens`, in one scan and without a shuffle.

    Counts match the `tokenizers` library with no added tokens or truncation; a special token inside
    a text counts as one. Null and empty texts count as 0, and long texts are counted in full.
    Returns one row per input row, including duplicates, so empty input gives an empty result.
    Other columns pass through, nulls included, unless their names collide with an output column.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    parse_compilable_spec(tokenizer_broadcast.value)

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(Texts.of(texts).offsets), _get_compiled_tokenizer(
            tokenizer_broadcast.value
        ).count(decode_strings(texts))

    schema_ddl = "n_bytes long, n_tokens long"
    return derive_columns(
        documents, count_batch, schema_ddl, keep_sources=False, slice_bytes=SLICE_BYTES
    )


@lru_cache(maxsize=1)
def _get_compiled_tokenizer(tokenizer_json: str) -> CompiledTokenizer:
    """Return the tokenizer, cached per worker so later tasks reuse its compiled transitions."""
    return CompiledTokenizer(tokenizer_json)
