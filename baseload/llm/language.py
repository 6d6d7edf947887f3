"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte n-grams. The other two terms are estimated from the input pages
by aggregating their text posteriors. Priors are smoothed hierarchically: host towards domain,
domain towards domain suffix, and suffix towards the whole crawl and its country's main language.
Each level uses leave-one-out counts, so no page contributes to its own host prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    get,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    size,
    substring_index,
    trim,
    when,
    xxhash64,
    zip_with,
)

from baseload.llm.html_blocks import Page
from baseload.llm.main_text import default_block_tree, extract_page_texts
from baseload.llm.tasks import Batches, derive_columns, map_batches, slice_batches
from baseload.llm.texts import Texts, byte_class, decode_strings, segment_sums
from baseload.operators.joins import join_lookup
from baseload.parameters import ParameterError
from baseload.sources.scratch import measured

DOCUMENTS_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 256
PRIOR_PAGES = 5.0
UNDETERMINED = "und"

# Selected country-code TLDs, grouped by the country's main language.
COUNTRY_LANGUAGES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_NGRAM_SIZES = (2, 4)
_NGRAM_HASH_BITS = 16
_LETTERS = byte_class(rb"[a-z\x80-\xFF]")
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*)$"
_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte n-grams, with a row of log-probabilities per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods minus their maximum, and whether it has letters."""
        ngrams, bounds = _hash_ngrams(column)
        sums = [
            segment_sums(row[ngrams].sum(axis=0), bounds)
            for row in self.log_probabilities
        ]
        # N-grams overlap, so divide by the number covering each byte to avoid overcounting.
        scores = np.column_stack(sums) / sum(_NGRAM_SIZES)
        return scores - scores.max(axis=1, keepdims=True), np.diff(bounds) > 0


def train_text_model(
    documents: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> TextModel:
    """Train an n-gram model on the full `text` of about `documents_per_language` rows per `lang`.

    Rows are sampled by a hash of `doc_id`, and only counts are collected to the driver. Rows with
    no language or text add no n-grams. If no row is labelled, the model's only language is "und".
    """
    labelled = documents.where("lang IS NOT NULL AND lang != ''")
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ParameterError(f"the labels name more than {MAX_LANGUAGES} languages")
    doc_counts = doc_counts or {UNDETERMINED: 1}
    lang_idx = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    bucket = pmod(xxhash64("doc_id"), get(lit(list(doc_counts.values())), lang_idx))
    sample = labelled.where(bucket < documents_per_language).select(
        lang_idx.alias("number"), "text"
    )
    partial_counts = map_batches(sample, _count_ngrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").sum("n").toArrow()
    counts = np.full((len(doc_counts), 1 << _NGRAM_HASH_BITS), 0.1)
    counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return TextModel(tuple(doc_counts), np.log(probabilities).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, prior_pages: float = PRIOR_PAGES
) -> DataFrame:
    """Identify the language of each page.

    Returns `page_id`, `url`, `lang`, its posterior `confidence`, `text_lang` and `declared_lang`.

    `prior_pages` is the smoothing strength at each level, as a pseudo-count of pages. Each page is
    read once, without truncation. Only scores are shuffled, and sums are combined map-side, so
    large hosts do not skew the aggregation.

    Missing evidence is skipped: a page without text is classified by markup and URL, and a page
    without a URL uses the crawl-wide prior. If all three are missing, the result is "und" with
    confidence 0. Ties are broken by language name. Returns one row per input row, and duplicates
    count towards the priors. Other columns are ignored, and empty input produces an empty result.
    """
    n_languages = len(model.languages)
    scored = measured(_score_pages(pages, model))
    declared = array_position(lit(list(model.languages)), col("declared_lang"))
    scored = scored.withColumn("declared", coalesce(declared, lit(0)).cast("int"))
    votes_by_declared = np.zeros((n_languages + 1, n_languages))
    for declared_idx, votes in _sum_votes(scored, ["declared"], n_languages).collect():
        votes_by_declared[declared_idx] = votes
    global_prior = (votes_by_declared.sum(axis=0) + 1) / (
        votes_by_declared.sum() + n_languages
    )

    hosts = _host_priors(scored, model.languages, global_prior, prior_pages)
    host_prior = _dirichlet_smooth(col("prior"), "host_votes", "votes", prior_pages)
    markup_likelihood = lit(
        _declared_likelihoods(votes_by_declared, prior_pages).tolist()
    )[col("declared")]
    prior = zip_with(
        coalesce(host_prior, lit(global_prior.tolist())),
        markup_likelihood,
        lambda a, b: a * b,
    )
    joint = zip_with(prior, "log_likelihoods", lambda p, log_lik: p * exp(log_lik))
    posterior = array_max("joint") / _array_sum("joint")
    has_evidence = col("has_text") | (col("declared") > 0) | col("host").isNotNull()
    return (
        join_lookup(scored, hosts, "host")
        .withColumn("joint", joint)
        .select(
            "page_id",
            "url",
            when(has_evidence, _argmax_language(model, "joint"))
            .otherwise(UNDETERMINED)
            .alias("lang"),
            when(has_evidence, posterior).otherwise(0.0).alias("confidence"),
            when(col("has_text"), _argmax_language(model, "log_likelihoods")).alias(
                "text_lang"
            ),
            "declared_lang",
        )
    )


def _score_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Compute each page's language evidence and `votes`, its text-only posterior."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    tree = default_block_tree()

    def score_batch(column: pa.Array) -> tuple:
        parsed = [Page(html) for html in decode_strings(column)]
        texts = [
            article or "\n".join(block.text for block in page.blocks)
            for page, article in zip(
                parsed, extract_page_texts(parsed, tree), strict=True
            )
        ]
        scores, has_text = broadcast_model.value.log_likelihoods(
            pa.array(texts, pa.large_string())
        )
        votes = np.exp(scores) * (has_text / np.exp(scores).sum(axis=1))[:, None]
        return (
            [page.language for page in parsed],
            has_text,
            scores.tolist(),
            votes.tolist(),
        )

    schema = "declared_lang string, has_text boolean, log_likelihoods array<double>"
    host = nullif(regexp_extract(lower(trim("url")), _HOST, 1), lit(""))
    domain = nullif(regexp_extract("host", rf"(?:^|\.)([^.]+\.{_SUFFIX})", 1), lit(""))
    projected = pages.select("page_id", col("url").cast("string"), "html")
    return (
        derive_columns(
            projected, score_batch, f"{schema}, votes array<double>", ["html"], False
        )
        .withColumn("host", host)
        .withColumn("domain", coalesce(domain, "host"))
        .withColumn("suffix", regexp_extract("domain", rf"\.({_SUFFIX})", 1))
    )


def _host_priors(
    scored: DataFrame,
    languages: tuple[str, ...],
    global_prior: np.ndarray,
    prior_pages: float,
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `prior` from the rest of the crawl."""
    n_languages = len(languages)
    hosts = measured(_sum_votes(scored.where("host IS NOT NULL"), _LEVELS, n_languages))
    domains = _sum_votes(hosts, _LEVELS[:2], n_languages)
    prior = lit(global_prior.tolist())
    tld = substring_index("suffix", ".", -1)
    for lang_idx, language in enumerate(languages):
        if language in COUNTRY_LANGUAGES:
            country_prior = (global_prior + 3 * np.eye(n_languages)[lang_idx]) / 4
            matches_tld = tld.isin(COUNTRY_LANGUAGES[language].split())
            prior = when(matches_tld, lit(country_prior.tolist())).otherwise(prior)
    level_priors = _sum_votes(hosts, _LEVELS[:1], n_languages).withColumn(
        "prior", prior
    )
    for join_key, children in (("suffix", domains), ("domain", hosts)):
        parents = level_priors.select(
            join_key, "prior", col("votes").alias("parent_votes")
        )
        smoothed = _dirichlet_smooth(col("prior"), "parent_votes", "votes", prior_pages)
        level_priors = join_lookup(children, parents, join_key).withColumn(
            "prior", smoothed
        )
    return level_priors.select("host", "prior", col("votes").alias("host_votes"))


def _dirichlet_smooth(
    prior: Column, group_col: str, member_col: str, prior_pages: float
) -> Column:
    """Return the Dirichlet posterior mean of a group's votes, excluding the member's own."""
    other_votes = zip_with(
        group_col, member_col, lambda a, b: greatest(a - b, lit(0.0))
    )
    totals = array_repeat(_array_sum(other_votes) + prior_pages, size(prior))
    counts = zip_with(other_votes, prior, lambda n, p: n + prior_pages * p)
    return zip_with(counts, totals, lambda n, total: n / total)


def _declared_likelihoods(
    votes_by_declared: np.ndarray, prior_pages: float
) -> np.ndarray:
    """Estimate P(declared | language) with a prior of 90% accuracy. Row 0 means undeclared."""
    n_languages = votes_by_declared.shape[1]
    counts = votes_by_declared[1:] + prior_pages * (
        0.9 * np.eye(n_languages) + 0.1 / n_languages
    )
    return np.vstack([np.ones(n_languages), counts / counts.sum(axis=0)])


def _sum_votes(
    df: DataFrame, keys: tuple[str, ...] | list[str], n_languages: int
) -> DataFrame:
    sums = (F.sum(col("votes")[lang_idx]) for lang_idx in range(n_languages))
    return df.groupBy(*keys).agg(array(*sums).alias("votes"))


def _array_sum(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def _argmax_language(model: TextModel, scores_col: str) -> Column:
    position = array_position(scores_col, array_max(scores_col)).cast("int")
    return element_at(lit(list(model.languages)), position)


def _hash_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the n-grams ending at each byte (one row per size) and the text bounds."""
    words = Texts.of(column).lowered().words(_LETTERS)
    spaced = words.spaced()
    bounds = spaced.offsets[words.firsts]
    padded = np.r_[np.zeros(4, np.uint8), spaced.data]
    four_grams = np.ndarray(len(spaced.data), ">u4", padded, 1, 1).astype(np.uint32)
    # Treat each text as preceded by a space so its n-grams exclude bytes of the previous text.
    for n_bytes in (1, 2, 3):
        positions = (bounds[:-1] + n_bytes - 1)[np.diff(bounds) >= n_bytes]
        four_grams[positions] = (
            four_grams[positions] & (1 << 8 * n_bytes) - 1 | 0x20 << 8 * n_bytes
        )
    masks = np.array([[(1 << 8 * n) - 1] for n in _NGRAM_SIZES], np.uint32)
    hashes = (four_grams & masks) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _NGRAM_HASH_BITS
    )
    return hashes.astype(np.intp), bounds


def _count_ngrams(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "text"):
        ngrams, bounds = _hash_ngrams(batch["text"])
        lang_offsets = np.repeat(
            batch["number"].to_numpy().astype(np.intp) << _NGRAM_HASH_BITS,
            np.diff(bounds),
        )
        counts = np.bincount((lang_offsets + ngrams).ravel())
        yield np.flatnonzero(counts), counts[counts > 0]
