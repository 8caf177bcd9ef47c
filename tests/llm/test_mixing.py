import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm.mixing import DomainClassifier, fit_mixture
from jobtide.llm.queries import DOMAIN_WEIGHTS, domain_mixture
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    make_documents_df,
    generate_text,
    uses_python,
)

MEMBERSHIP_SCHEMA = "doc_id long, n_tokens long, posterior array<double>"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(10)
    languages = ["en", "de"] * 30
    documents_df = make_documents_df(
        spark, [generate_text(rng, 200, language) for language in languages]
    )
    labels_df = spark.createDataFrame(
        [*enumerate(languages), (None, "en"), (3, None), (0, "other")], LABEL_SCHEMA
    )
    return DomainClassifier.fit(documents_df, labels_df, ["en", "de"])


def expected_tokens(rows) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)


def test_posteriors_for_unseen_texts_and_edge_cases(spark, classifier):
    rng = random.Random(11)
    mixed_text = (
        f"{generate_text(rng, 30_000, 'en')} {generate_text(rng, 30_000, 'de')}"
    )
    rows = [
        (0, generate_text(rng, 30, "en")),
        (1, generate_text(rng, 30, "de")),
        (2, mixed_text),
        (3, None),
        (4, " \n"),
        (None, "a\tb"),
    ]
    df = spark.createDataFrame(rows + [rows[0]], DOCUMENT_SCHEMA).withColumns(
        {"word": F.lit(1), "posterior": F.lit(2)}
    )
    memberships_df = classifier.memberships(df)
    rows_by_id = {row.doc_id: row for row in memberships_df.collect()}
    assert {doc_id: row.n_tokens for doc_id, row in rows_by_id.items()} == {
        0: 60,
        1: 30,
        2: 60_000,
        3: 0,
        4: 0,
        None: 2,
    }
    assert rows_by_id[0].posterior[0] > 0.99 and rows_by_id[1].posterior[1] > 0.99
    assert 0.1 < rows_by_id[2].posterior[0] < 0.9
    assert (
        rows_by_id[3].posterior == rows_by_id[4].posterior == pytest.approx([0.5, 0.5])
    )
    assert not uses_python(memberships_df)


def test_sampling_rates_match_closed_form_when_bounds_are_inactive(spark):
    rng = np.random.default_rng(12)
    token_counts = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.5] * 3, 200)
    df = spark.createDataFrame(
        list(zip(range(200), token_counts.tolist(), posteriors.tolist())),
        MEMBERSHIP_SCHEMA,
    )
    rates = [
        row.rate
        for row in sorted(fit_mixture(df, {"a": 4, "b": 3, "c": 3}).rates.collect())
    ]
    residual = (
        token_counts.sum() * np.array([0.4, 0.3, 0.3]) - token_counts @ posteriors
    )
    assert rates == pytest.approx(
        1
        + posteriors
        @ np.linalg.solve(posteriors.T * token_counts @ posteriors, residual),
        abs=1e-6,
    )


def test_meets_targets_with_rates_clipped_at_both_bounds(spark):
    rng = np.random.default_rng(13)
    rows = list(
        zip(
            range(300),
            rng.integers(1, 500, 300).tolist(),
            rng.dirichlet([0.3] * 3, 300).tolist(),
        )
    )
    mixture = fit_mixture(
        spark.createDataFrame(rows, MEMBERSHIP_SCHEMA),
        {"a": 0.55, "b": 0.33, "c": 0.12},
        max_rate=2,
    )
    rate_rows = mixture.rates.collect()
    assert mixture.converged and not uses_python(mixture.rates)
    assert (min(row.rate for row in rate_rows), max(row.rate for row in rate_rows)) == (
        0,
        2,
    )
    assert expected_tokens(rate_rows) / sum(row[1] for row in rows) == pytest.approx(
        [0.55, 0.33, 0.12], abs=1e-4
    )


def test_infeasible_target_is_reported_as_not_converged(spark):
    rows = [(1, 90, [1.0, 0.0, 0.0]), (2, 10, [0.0, 1.0, 0.0]), (3, 0, [0.0, 0.0, 1.0])]
    mixture = fit_mixture(
        spark.createDataFrame(rows, MEMBERSHIP_SCHEMA),
        {"a": 45, "b": 45, "c": 10},
        max_rate=2,
    )
    assert not mixture.converged
    assert mixture.expected == pytest.approx({"a": 45, "b": 20, "c": 0})
    assert [row.rate for row in sorted(mixture.rates.collect())] == pytest.approx(
        [0.5, 2, 0]
    )


def test_resample_upsamples_and_downsamples_whole_rows(spark):
    ids = [None, *range(1, 2_000)]
    rows = [
        (doc_id, 1, [0.0, 1.0] if i % 4 == 0 else [1.0, 0.0])
        for i, doc_id in enumerate(ids)
    ]
    mixture = fit_mixture(
        spark.createDataFrame(rows, MEMBERSHIP_SCHEMA), {"a": 1, "b": 1}
    )
    documents_df = spark.createDataFrame(
        [(doc_id, "own") for doc_id in ids], "doc_id long, copies string"
    )
    resampled_df = mixture.resample(documents_df)
    counts_by_id = Counter(
        row.doc_id for row in resampled_df.filter("copies = 'own'").collect()
    )
    assert resampled_df.columns == documents_df.columns and not uses_python(
        resampled_df
    )
    assert {counts_by_id[doc_id] for doc_id in ids[::4]} == {2}
    assert sum(counts_by_id.values()) == pytest.approx(2_000, abs=60)
    assert (
        Counter(
            row.doc_id
            for row in mixture.resample(documents_df.repartition(3)).collect()
        )
        == counts_by_id
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = make_documents_df(spark, [])
    empty_classifier = DomainClassifier.fit(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA), ["a", "b"]
    )
    assert empty_classifier.memberships(
        make_documents_df(spark, ["text"])
    ).collect() == [(0, 1, [0.5, 0.5])]
    assert (
        fit_mixture(empty_classifier.memberships(empty_df), {"a": 1, "b": 1})
        .resample(empty_df)
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        fit_mixture(empty_classifier.memberships(empty_df), {"a": 1, "b": -1})


def test_sample_data_mixture_matches_domain_weights(spark, sample_data):
    rows = domain_mixture(spark, sample_data).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, weight in DOMAIN_WEIGHTS.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row[f"posterior_{domain}"] for row in rows
        )
        assert domain_tokens / total_tokens == pytest.approx(weight, abs=1e-3)
