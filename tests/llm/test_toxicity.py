import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobtide.llm.examples import sample_labelled_documents
from jobtide.llm.logistic import L2_PENALTY, fit_paired_logistic, sigmoid
from jobtide.llm.queries import Corpus, document_toxicity
from jobtide.llm.toxicity import IdentityTermSwapper, fit_toxicity_model
from tests.llm.support import DOCUMENT_SCHEMA, make_documents_df, generate_text

TOXICITY_LABEL_SCHEMA = "doc_id long, label int"
# The identity groups, insults and example sentences are synthetic test data.
GROUPS = [("zorbian", "quellish", "marnic")]
INSULTS = ("blockhead", "dimwit", "nitwit", "lummox", "buffoon", "oaf")


@pytest.fixture(scope="module")
def biased(spark):
    """Training data where one identity term appears only in toxic examples, some with insults too rare to learn."""
    rng = random.Random(14)
    toxic = [
        f"{generate_text(rng, 8)} that {'zorbian' * (i % 4 > 0)} {rng.choice(INSULTS)}."
        for i in range(120)
    ]
    toxic += [
        f"{generate_text(rng, 8)} that zorbian {letter}ungler."
        for letter in "bcdfghjklmnp"
    ]
    neutral = [
        f"{generate_text(rng, 9)} that {rng.choice(['quellish', 'marnic', '', ''])}."
        for _ in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic))) for i in range(len(toxic + neutral))],
        TOXICITY_LABEL_SCHEMA,
    )
    return make_documents_df(spark, toxic + neutral), labels_df


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased, identity_terms=GROUPS)


def test_pairing_removes_identity_bias_and_still_detects_toxicity(biased, model):
    texts = pa.array(
        [
            "My neighbour is Zorbian.",
            "My neighbour is Quellish.",
            "that marnic dimwit",
            "That OAF!",
        ]
    )
    unpaired_scores = fit_toxicity_model(
        *biased, identity_terms=GROUPS, pairing=0
    ).probabilities(texts)
    paired_scores = model.probabilities(texts)
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    assert paired_scores[0] < 0.05 and paired_scores[0] == pytest.approx(
        paired_scores[1], abs=0.005
    )
    assert min(paired_scores[2:]) > 0.5


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def test_duplicates_of_long_toxic_text_do_not_change_model(spark, biased):
    documents_df, labels_df = biased
    base_count = documents_df.count()
    long_text = " ".join([*generate_random_words(random.Random(17), 600), INSULTS[0]])

    def fit_with_copies(num_copies: int):
        ids = range(base_count, base_count + num_copies)
        train_documents_df = documents_df.union(
            spark.createDataFrame([(i, long_text) for i in ids], DOCUMENT_SCHEMA)
        )
        train_labels_df = labels_df.union(
            spark.createDataFrame([(i, 1) for i in ids], TOXICITY_LABEL_SCHEMA)
        )
        return fit_toxicity_model(
            train_documents_df,
            train_labels_df,
            identity_terms=GROUPS,
            max_examples=base_count + 1,
        )

    model_with_duplicates = fit_with_copies(base_count // 2)
    assert (
        model_with_duplicates.probabilities(
            pa.array([f"that {insult}" for insult in INSULTS])
        ).min()
        > 0.5
    )
    assert model_with_duplicates == fit_with_copies(1)


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(18)
    insults = generate_random_words(rng, 1_200)
    texts = [f"{insult} {i}" for insult in insults for i in range(7)] + [
        generate_text(rng, 12) for _ in range(4_000)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i < 7 * len(insults))) for i in range(len(texts))],
        TOXICITY_LABEL_SCHEMA,
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    assert (model.probabilities(pa.array(insults)) > 0.5).all()
    assert model.probabilities(pa.array([generate_text(rng, 12)]))[0] < 0.5


def test_swaps_identity_terms_within_same_category():
    swapper = IdentityTermSwapper([("Elf", "dwarf"), ("tall", "short")])
    pairs = [
        pair[1:]
        for pair in swapper.pairs(
            pa.array(["A tall Elf! The shelf. No one", "shelves", None])
        )
    ]
    assert pairs == [("a tall elf", "a short dwarf")]


def test_paired_logistic_fit_minimizes_objective():
    rng = np.random.default_rng(15)
    counts = rng.binomial(2, 0.15, (300, 6))
    differences = rng.integers(-1, 2, (5, 6))
    is_positive = rng.random(300) < sigmoid(counts @ [2, 2, 1, 0, -1, -2] - 1)
    weights, bias = fit_paired_logistic(counts, is_positive, differences, 0.5, 1.0)
    residuals = sigmoid(counts @ weights + bias) - is_positive
    gradient = (
        residuals @ counts
        + differences @ weights @ differences
        + 1.0
        + L2_PENALTY * weights
    )
    assert 0 < (weights > 0).sum() < 6
    assert (
        np.abs(gradient[weights > 0]).max() < 0.1 and gradient[weights == 0].min() > 0
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(16), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} «nitwit»"),
        (None, "lummox"),
        (None, "lummox"),
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"score": F.lit("own"), "label": F.lit(1)}
    )
    scores = [
        row.score
        for row in df.withColumn("score", model.score()).select("score").collect()
    ]
    assert [score >= 0.5 for score in scores] == [False, False, False, True, True, True]
    assert 0 < scores[0] == scores[1] == min(scores) and scores[4] == scores[5] <= 1
    assert df.limit(0).select(model.score()).collect() == []


@pytest.mark.parametrize("flags", [[], [(0, 0), (1, None), (None, 1), (2, 1)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, flags):
    baseline_model = fit_toxicity_model(
        make_documents_df(spark, ["fine", "oaf", None]),
        spark.createDataFrame(flags, TOXICITY_LABEL_SCHEMA),
    )
    assert baseline_model.probabilities(pa.array(["oaf", ""])).max() < 0.5


def test_sample_size_is_bounded_with_duplicate_doc_ids(spark):
    documents_df = spark.createDataFrame(
        [(i % 50, f"text {i}") for i in range(500)], DOCUMENT_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(i % 50, i // 50) for i in range(100)], TOXICITY_LABEL_SCHEMA
    ).withColumn("text", F.lit("own"))
    examples = sample_labelled_documents(
        documents_df.withColumn("label", F.lit(7)), labels_df, 20
    ).collect()
    assert len(examples) == len({row.doc_id for row in examples}) == 20
    assert {row.label for row in examples} == {1}


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    rows = document_toxicity(spark, sample_data).collect()
    true_labels = dict(
        Corpus(spark, sample_data)["labels"].select("doc_id", "toxic").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([predicted for predicted, toxic in predictions_and_labels if toxic])
        >= 0.75
    )
    assert (
        np.mean([predicted for predicted, toxic in predictions_and_labels if not toxic])
        <= 0.05
    )
