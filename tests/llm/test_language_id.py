"""Test each language identification signal in isolation, and accuracy on held-out documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SYLLABLES, prose, with_conflicting_columns
from visitflow.llm.corpus import read_table
from visitflow.llm.language_id import (
    corpus_languages,
    extract_document_features,
    filter_by_language,
    fit_text_model,
    identify_languages,
    estimate_priors,
    extract_page_features,
)

# A synthetic word that is equally frequent in every language.
NEUTRAL_TEXT = "xyxy"


def make_html_page(text: str, declared_lang: str | None = None) -> str:
    attribute = f" LANG='{declared_lang}'" if declared_lang else ""
    return f"<html{attribute}><script>{prose(0, 500)}</script><p>{text}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, prose(i, 200, lang)[:900]) for lang in SYLLABLES for i in range(20)]
    rows = [(lang, f"{text} {NEUTRAL_TEXT}") for lang, text in rows] + [
        (None, "x"),
        ("it", None),
    ]
    return fit_text_model(spark.createDataFrame(rows, ["lang", "text"]))


@pytest.fixture(scope="module")
def judged(spark, model) -> dict:
    hosts_by_lang = {
        "de": "news.example.de",
        "fr": "www.example.fr",
        "en": "www.example.com",
    }
    rows = [
        ("", f"https://{host}/{i}", make_html_page(prose(i, 50, lang), lang))
        for lang, host in [
            *hosts_by_lang.items(),
            ("fr", "fr.example.com"),
            ("en", "other.com"),
        ]
        for i in range(40)
    ]
    rows += [
        ("by host", "http://user@FR.example.com:8080/x", make_html_page(NEUTRAL_TEXT)),
        ("by domain", "http://new.other.com/", make_html_page(NEUTRAL_TEXT)),
        ("by suffix", "http://unseen.de/", make_html_page(NEUTRAL_TEXT)),
        ("by declaration", "http://unseen.org/", make_html_page(NEUTRAL_TEXT, "de-AT")),
        (
            "by text",
            "http://news.example.de/",
            make_html_page(prose(99, 30_000, "fr"), "de"),
        ),
        ("no address", None, make_html_page(prose(98, 30, "de"), "zz")),
        (
            "other script",
            "http://www.example.com/",
            make_html_page("ภาษาไทย ไม่มี ในแบบจำลอง " * 30),
        ),
        ("no letters", "http://www.example.com/", make_html_page("12 345 !?", "en")),
        ("null", "not an address", None),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, ["name", "url", "html"])
    )
    features = extract_page_features(pages, model)
    predictions = identify_languages(
        features, model, estimate_priors(features, model)
    ).collect()
    assert len(predictions) == len(rows)
    return {row.row.name: row for row in predictions}


@pytest.mark.parametrize(
    "name, language",
    [
        ("by host", "fr"),
        ("by domain", "en"),
        ("by suffix", "de"),
        ("by declaration", "de"),
        ("by text", "fr"),
        ("no address", "de"),
        ("other script", "und"),
        ("no letters", "und"),
        ("null", "und"),
    ],
)
def test_strongest_signal_determines_language(judged, name, language):
    assert (judged[name].language, judged[name].kept) == (language, language != "und")


def test_model_excludes_languages_without_training_text(model):
    assert model.languages == ("de", "en", "fr", "und")


def test_accuracy_on_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    model = fit_text_model(docs.filter("doc_id % 2 = 0"), max_rows=200)
    features = extract_document_features(docs.filter("doc_id % 2 = 1"), model)
    predictions = identify_languages(features, model, estimate_priors(features, model))
    is_correct = (F.col("language") == F.col("row.lang")) & F.col("kept")
    assert predictions.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98


def test_filter_keeps_requested_languages_and_preserves_columns(spark):
    rows = [
        (i, prose(i, 60, lang), lang, None) for i, lang in enumerate([*SYLLABLES] * 5)
    ]
    rows += [rows[1], (None, prose(77, 60, "de"), None, "s"), (20, None, "de", "s")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    filtered_df = filter_by_language(with_conflicting_columns(docs), wanted=["de"])
    assert filtered_df.columns == with_conflicting_columns(docs).columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        1,
        1,
        4,
        7,
        10,
        13,
    ]
    unlabelled_df = docs.withColumn("lang", F.lit(None).cast("string"))
    assert filter_by_language(unlabelled_df).count() == len(rows) - 1


def test_query_covers_every_document_and_page(spark, sample, no_corpus):
    predictions = corpus_languages(spark, sample)
    match_rate_expr = F.avg((F.col("language") == F.col("declared")).cast("int"))
    doc_count, page_count, match_rate = predictions.agg(
        F.count("doc_id"), F.count("page_id"), match_rate_expr
    ).first()
    assert [doc_count, page_count] == [
        read_table(spark, sample, t).count() for t in ("documents", "pages")
    ]
    assert match_rate > 0.9
    assert corpus_languages(spark, no_corpus).collect() == []
