import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobtide.llm import pages
from jobtide.llm.language import (
    LanguageProfiles,
    identify_languages,
    filter_by_language,
)
from jobtide.llm.queries import LANGUAGES, Corpus, text_languages
from tests.llm.support import LABEL_SCHEMA, make_documents_df, generate_text

INPUT_SCHEMA = "doc_id long, text string, declared string, host string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng, languages = random.Random(17), LANGUAGES * 10
    documents_df = make_documents_df(
        spark, [generate_text(rng, 300, language) for language in languages]
    )
    return LanguageProfiles.fit(
        documents_df,
        spark.createDataFrame(list(enumerate(languages)), LABEL_SCHEMA),
        LANGUAGES,
    )


def identify(spark, rows, profiles) -> dict:
    result_df = identify_languages(
        spark.createDataFrame(rows, INPUT_SCHEMA),
        profiles,
        declared="declared",
        host="host",
    )
    return {row.doc_id: row for row in result_df.collect()}


def test_each_signal_determines_language_when_others_are_uninformative(spark, profiles):
    rng = random.Random(18)
    host_languages = {
        "www.alpha.example": "fr",
        "beta.example": "en",
        "gamma.example": "en",
        "delta.test": "es",
        "e.org": "de",
    }
    rows = [
        (100, generate_text(rng, 20, language), None, host)
        for host, language in host_languages.items()
        for _ in range(30)
    ]
    cases = [
        ("123", None, "www.alpha.example", "fr"),
        ("", None, "new.alpha.example", "fr"),
        (None, None, "new.test", "es"),
        (None, None, "new.example.de", "de"),
        (None, None, None, "en"),
        (None, " FR-ca", "new.invalid", "fr"),
        (None, "tlh", "other.localhost", "en"),
        (generate_text(rng, 50_000, "de"), "en", "beta.example", "de"),
        ("Это предложение написано на другом языке", "en", "beta.example", "und"),
    ]
    predictions = identify(
        spark, rows + [(i, *case[:3]) for i, case in enumerate(cases)], profiles
    )
    assert [predictions[i].language for i in range(len(cases))] == [
        case[3] for case in cases
    ]
    assert [predictions[i].text_language for i in range(len(cases))] == [None] * 7 + [
        "de",
        "und",
    ]


def test_posterior_matches_numpy_reference(spark, profiles):
    texts = ["er", "ung", "é", "os"]
    tags = ["de", None, None, None]
    hosts = ["a.one.example", "a.one.example", "b.one.example", "two.example"]
    likelihoods = np.exp(profiles.log_likelihoods(pa.array(texts)))
    likelihoods[0, LANGUAGES.index("de")] *= 20
    probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    prior = (probs.sum(axis=0) + 1) / (len(probs) + probs.shape[1])
    for peer_probs in (probs[1:4], probs[1:3], probs[1:2]):
        prior = (peer_probs.sum(axis=0) + 10 * prior) / (len(peer_probs) + 10)
    predictions = identify(spark, list(zip(range(4), texts, tags, hosts)), profiles)
    assert predictions[0].confidence == pytest.approx(
        (likelihoods[0] * prior).max() / (likelihoods[0] @ prior)
    )


def test_filter_preserves_rows_with_duplicate_ids_and_column_name_collisions(
    spark, profiles
):
    rng = random.Random(19)
    english = generate_text(rng, 30, "en")
    german = generate_text(rng, 30, "de")
    matching_rows = [
        (1, english, None, None),
        (1, english, None, None),
        (None, english, "x", "a"),
    ]
    excluded_rows = [
        (1, german, None, None),
        (2, None, None, "a"),
        (3, "", None, "a"),
        (4, "12 34", None, "a"),
    ]
    extra_columns = {name: F.lit("own") for name in ("language", "fingerprint", "kept")}
    df = spark.createDataFrame(matching_rows + excluded_rows, INPUT_SCHEMA).withColumns(
        extra_columns
    )
    filtered_df = filter_by_language(df, profiles, ["en"], host="host")
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, "own", "own", "own") for row in matching_rows
    )
    assert filter_by_language(df.limit(0), profiles, ["en"]).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = LanguageProfiles.fit(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA), LANGUAGES
    )
    assert (
        identify(spark, [(1, "some words", None, None)], empty_profiles)[1].language
        == "und"
    )


def test_extracts_fields_from_html_and_urls(spark):
    # The HTML and URLs are synthetic test data.
    rows = [
        (
            "<HTML id=a LANG='pt-BR'><script>'</p>'</script><nav>menu</nav>one&amp;two<!-- x",
            "https://u@A.b.co.uk:80/",
        ),
        (
            '<meta content="de" http-equiv="Content-Language"><p lang="fr">three',
            "www.example.org./de?x=1",
        ),
        ("<html>", "archive"),
        (None, None),
    ]
    html = F.col("html")
    host = pages.extract_host(F.col("url"))
    url_columns = host, pages.extract_registered_domain(host), pages.extract_tld(host)
    parsed_df = spark.createDataFrame(rows, "html string, url string").select(
        F.trim(pages.extract_visible_text(html)),
        pages.extract_declared_language(html),
        *url_columns,
    )
    assert parsed_df.collect() == [
        ("one two", "pt-BR", "a.b.co.uk", "b.co.uk", "uk"),
        ("three", "de", "www.example.org", "example.org", "org"),
        ("", None, "archive", "archive", ""),
        (None,) * 5,
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    documents_df = Corpus(spark, sample_data)["documents"]
    labels_df = documents_df.filter("doc_id % 2 = 0").select(
        "doc_id", F.col("lang").alias("label")
    )
    fitted_profiles = LanguageProfiles.fit(documents_df, labels_df, LANGUAGES)
    rows = identify_languages(
        documents_df.filter("doc_id % 2 = 1"), fitted_profiles, ["lang"], host="source"
    ).collect()
    assert np.mean([row.language == row.lang for row in rows]) >= 0.98


def test_identifies_language_of_every_sample_page_and_document(spark, sample_data):
    corpus = Corpus(spark, sample_data)
    rows = text_languages(spark, sample_data).collect()
    page_rows = [row for row in rows if row.doc_id is None]
    assert (len(page_rows), len(rows) - len(page_rows)) == (
        corpus["pages"].count(),
        corpus["documents"].count(),
    )
    assert np.mean([row.text_language == row.declared for row in page_rows]) >= 0.95
