"""Tests for language identification, which falls back to markup, suffix and host for short text."""

import numpy as np
import pyarrow as pa
import pytest

from baseload.llm import queries
from baseload.llm.language import identify_languages, train_text_model
from tests.llm.corpus import count_row_occurrences, read_sample_rows, with_extra_columns

ENGLISH = "the children were walking through the woods when they heard that something was wrong"
GERMAN = "die Kinder gingen durch den Wald und hörten plötzlich dass etwas nicht richtig schien"
FRENCH = "les enfants marchaient dans la forêt quand ils ont entendu quelque chose de bizarre"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (None, FRENCH, "fr"),
        (4, None, "fr"),
        (5, "x", None),
    ]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_text_model(with_extra_columns(labelled_df, "number", "count"))


def page(text, declared_lang=None):
    return f"<html lang='{declared_lang or ''}'><article><p>{text}</p></article>"


def run_language_identification(spark, model, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return identify_languages(
        with_extra_columns(pages_df, "lang", "host", "votes"), model
    )


def test_each_signal_determines_language_when_stronger_signals_are_missing(
    spark, model
):
    crawl_rows = [(None, "https://www.news.com/a", page(ENGLISH, "en"))] * 40
    crawl_rows += [(None, "https://fr.blog.co.uk/a", page(FRENCH))] * 20
    crawl_rows += [(None, "https://de.news.com/a", page(GERMAN, "de-AT"))] * 10
    cases = {
        "text against all else": ("https://www.news.com/b", page(GERMAN, "en"), "de"),
        "markup": (None, page("123", "DE"), "de"),
        "host against its domain": (
            "HTTP://user@DE.news.com:80/b?c",
            page("123"),
            "de",
        ),
        "domain of a new host": ("https://new.blog.co.uk/", page("123"), "fr"),
        "suffix as seen": ("https://other.com", page("123"), "en"),
        "suffix of a country": ("https://other.de", page("123"), "de"),
        "whole crawl": ("http://10.0.0.1/", page("123"), "en"),
        "nothing": (None, None, "und"),
    }
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases.values())]
    predictions = dict(
        run_language_identification(spark, model, crawl_rows + rows)
        .select("page_id", "lang")
        .collect()
    )
    assert {name: predictions[n] for n, name in enumerate(cases)} == {
        n: c[2] for n, c in cases.items()
    }


def test_posterior_is_smoothed_language_share_of_other_pages_on_host(spark, model):
    rows = [(None, "http://a.org/x", page(GERMAN * 9))] * 3 + [
        (1, "http://a.org/y", "")
    ]
    row = run_language_identification(spark, model, rows).where("page_id = 1").first()
    global_prior = (3 + 1) / (3 + 3)
    assert (row.lang, row.text_lang) == ("de", None)
    assert row.confidence == pytest.approx((3 + 5 * global_prior) / (3 + 5))


def test_handles_edge_case_pages_and_empty_tables(spark, model):
    rows = [
        (1, "", ""),
        (2, "::::", None),
        (3, "no address", page(f"{FRENCH} " * 20_000, "xx")),
    ]
    result_df = run_language_identification(spark, model, rows * 2)
    assert count_row_occurrences(
        result_df, "page_id", "lang", "confidence", "declared_lang"
    ) == {
        (1, "und", 0.0, None): 2,
        (2, "und", 0.0, None): 2,
        (3, "fr", 1.0, "xx"): 2,
    }
    assert run_language_identification(spark, model, []).count() == 0
    empty_model = train_text_model(
        spark.createDataFrame([], "doc_id long, text string, lang string")
    )
    assert count_row_occurrences(
        run_language_identification(spark, empty_model, rows), "lang"
    ) == {("und",): 3}


def test_batch_scores_match_individual_scores(model):
    batch_scores, _ = model.log_likelihoods(pa.array(["a", None, ENGLISH, "ö", GERMAN]))
    individual_scores = [
        model.log_likelihoods(pa.array([t]))[0][0]
        for t in ["a", "", ENGLISH, "ö", GERMAN]
    ]
    assert np.allclose(batch_scores, individual_scores)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labelled_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = train_text_model(
        labelled_df.where("doc_id % 2 = 0"), documents_per_language=40
    )
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text", "lang")
    _, texts, languages = zip(*(row for row in rows if row[0] % 2), strict=True)
    scores, _ = model.log_likelihoods(pa.array(texts))
    assert np.mean(np.array(model.languages)[scores.argmax(axis=1)] == languages) > 0.97


def test_query_predictions_match_language_in_sample_page_urls(spark, medium_dir):
    rows = queries.page_languages(spark, medium_dir).collect()
    assert len(rows) == len(read_sample_rows(medium_dir, "pages", "page_id"))
    assert np.mean([f"/{row.lang}/" in row.url for row in rows]) > 0.97
