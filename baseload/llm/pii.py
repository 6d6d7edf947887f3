"""PII pseudonymization using realistic surrogates that keep the text natural."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from baseload.llm.entities import find_entities
from baseload.llm.surrogates import SurrogateGenerator
from baseload.llm.tasks import derive_columns
from baseload.llm.texts import decode_strings
from baseload.parameters import ParameterError

_RESULT_SCHEMA = (
    "text string, surrogates array<struct<kind: string, start: long, stop: long>>"
)


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize `text` and add `surrogates`, each replacement's kind and span in the new text.

    Replaces names, dates of birth, street, email and IP addresses, phone, card, bank account and
    social security numbers, and credentials. Surrogates preserve the original's format, checksum,
    script, gender or decade. Within a document, values map one-to-one to surrogates. The mapping is
    consistent across documents unless that would cause a collision within a document. Anyone with
    the `key` can reverse the replacements, so keep it secret. Runs in one scan with no shuffle.

    Text with no detected PII is unchanged, nulls stay null, and text is never truncated. Returns
    one row per input row, including duplicates, so empty input produces an empty result. Other
    columns pass through, nulls included, except that an existing `surrogates` column is
    overwritten.
    """
    if not key:
        raise ParameterError("surrogates need a secret key")
    return derive_columns(
        documents, partial(_pseudonymize_batch, SurrogateGenerator(key)), _RESULT_SCHEMA
    )


def pseudonymize_text(
    text: str, surrogates: SurrogateGenerator
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and each surrogate's (kind, start, stop) in code points."""
    entities = find_entities(text)
    parts, spans, cursor, shift = [], [], 0, 0
    for entity, surrogate in zip(
        entities, surrogates.for_document(text, entities), strict=True
    ):
        parts += [text[cursor : entity.start], surrogate]
        spans.append(
            (entity.kind, entity.start + shift, entity.start + shift + len(surrogate))
        )
        cursor = entity.stop
        shift = shift + len(surrogate) - (entity.stop - entity.start)
    return "".join([*parts, text[cursor:]]), spans


def _pseudonymize_batch(
    surrogates: SurrogateGenerator, column: pa.Array
) -> tuple[pa.Array, tuple]:
    texts, spans = zip(
        *(pseudonymize_text(text, surrogates) for text in decode_strings(column)),
        strict=True,
    )
    return (
        pa.array(
            texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False)
        ),
        spans,
    )
