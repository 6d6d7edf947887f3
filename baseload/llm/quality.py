"""Document quality filtering by content share, using a conditional random field to label lines."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from baseload.llm.crf import LinearChainCRF, fit_crf
from baseload.llm.line_features import compute_text_metrics
from baseload.llm.tasks import (
    Batches,
    derive_columns,
    map_batches,
    apply_text_step,
    slice_batches,
)
from baseload.llm.texts import segment_ids, segment_sums

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_DOCUMENTS = 2_000
MAX_TRAINING_LINES = 20_000

# Synthetic example lines for each class, always added to the labelled training data.
EXAMPLE_CONTENT = """\
The council met on Tuesday and agreed to repair the old bridge before the winter floods arrive.
Nobody had expected the harvest to be so large, and the barns were full by the end of August.
"We will try again next year," she said, folding the map.
It worked.
Water boils at a lower temperature in the mountains, because the air presses on it less.
Why did the second attempt fail? The answer lies in the way the samples were stored.
In 1987 the town had 4,200 inhabitants; today it has nearly three times as many.
Der Zug hielt an jedem Dorf, und so wurde es Abend, bis wir die Küste erreichten.
Les élèves ont planté des arbres le long de la rivière pour protéger les berges.
La receta es sencilla, pero hay que dejar reposar la masa toda la noche.
A short history of the lighthouse and of the families who kept it
The results were checked twice, and both times they came out the same."""
EXAMPLE_BOILERPLATE = """\
Home | News | Sport | Weather | Contact
Log in
Share Tweet Pin Email
<< Previous 1 2 3 4 5 Next >>
CLICK HERE NOW!!! BEST PRICES!!! FREE SHIPPING!!!
*** win $$$ today *** limited %%% offer ### act now &&&
Home > Shop > Garden > Tools
cheap cheap cheap cheap cheap cheap cheap cheap cheap cheap cheap cheap
Privacy Policy | Terms of Use | Cookie Settings
SUBSCRIBE TO OUR NEWSLETTER
-------- ======== --------
#travel #food #summer #love #photo"""

_RUN_LINES = 4
_SEQUENCE_LINES = 12
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Train the line classifier on documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    Lines inherit their document's label. Short runs of lines are shuffled into mixed sequences,
    since the model would otherwise never see a label transition. Training runs on the driver, on at
    most `max_lines` lines from `max_documents` documents, both sampled by hash. Null ids, labels
    and texts are skipped, and documents with conflicting labels are treated as bad. With no
    labelled documents, only the built-in examples are used.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_content"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = labelled.select(
        xxhash64("doc_id", "text").alias("key"), "text", "is_content"
    )
    schema = "key long, line_no long, is_content boolean, features array<double>"
    lines = (
        map_batches(texts, _extract_training_lines, schema)
        .orderBy(expr(f"xxhash64(key, line_no DIV {_RUN_LINES})"), "line_no")
        .limit(max_lines)
        .collect()
    )
    features, is_content = _build_example_lines()
    features = np.vstack([features, *(line.features for line in lines)])
    is_content = np.array([*is_content, *(line.is_content for line in lines)])
    line_idx = np.arange(len(features) // _SEQUENCE_LINES * _SEQUENCE_LINES)
    sequences = line_idx.reshape(-1, _SEQUENCE_LINES)
    return fit_crf(features[sequences], is_content[sequences])


def assess_quality(
    documents: DataFrame,
    model: LinearChainCRF,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics for `text` and a `kept` flag, in one scan with no shuffle.

    - `n_words`, `word_chars` (code points) and `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in an 8-gram that occurs more than once in the text.
    - `line_is_content`: the Viterbi label of each non-blank line.
    - `content_share`: the fraction of `word_chars` in content lines.
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them repeated.
    - `kept`: not `base_failed`, and `content_share` is at least `min_content_share`.

    Null or empty text scores 0 on every metric and is not kept. Text is never truncated. Returns
    one row per input row, including duplicates, so empty input produces an empty result. Other
    columns pass through, nulls included, unless overwritten by an output column of the same name.
    """
    schema = f"{_COUNTS_SCHEMA}, line_is_content array<boolean>, content_share double"
    failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return (
        derive_columns(documents, partial(_classify_lines, model), schema)
        .withColumn("base_failed", expr(failed_expr))
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def drop_low_quality(
    documents: DataFrame, model: LinearChainCRF, **thresholds
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with their columns unchanged."""
    assess = partial(assess_quality, model=model, **thresholds)
    return apply_text_step(documents, lambda df: assess(df).where("kept"))


def _classify_lines(model: LinearChainCRF, column: pa.Array) -> tuple:
    metrics = compute_text_metrics(column)
    is_content = model.decode(metrics.features, metrics.bounds)
    content_chars = segment_sums(metrics.line_chars * is_content, metrics.bounds)
    content_share = content_chars / np.maximum(metrics.word_chars, 1)
    return (
        *metrics[:5],
        pa.ListArray.from_arrays(metrics.bounds, is_content),
        content_share,
    )


def _extract_training_lines(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        metrics = compute_text_metrics(batch["text"])
        doc_idx = segment_ids(metrics.bounds)
        line_no = np.arange(len(doc_idx)) - metrics.bounds[doc_idx]
        yield batch["key"].take(doc_idx), line_no, batch["is_content"].take(
            doc_idx
        ), metrics.features.tolist()


def _build_example_lines() -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for the built-in examples, in runs of alternating class."""
    # Add boilerplate with trailing periods so the model does not treat a period alone as content.
    with_periods = EXAMPLE_BOILERPLATE.replace("\n", ".\n")
    metrics = compute_text_metrics(
        pa.array([EXAMPLE_BOILERPLATE, EXAMPLE_CONTENT, with_periods, EXAMPLE_CONTENT])
    )
    doc_idx = segment_ids(metrics.bounds)
    order = np.argsort(
        (np.arange(len(doc_idx)) - metrics.bounds[doc_idx]) // _RUN_LINES, kind="stable"
    )
    return metrics.features[order], doc_idx[order] % 2 == 1
