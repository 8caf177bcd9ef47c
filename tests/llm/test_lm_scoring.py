import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm.hidden_markov import HiddenMarkovModel, PackedSequences
from jobtide.llm.lm_scoring import SYMBOL_TYPE, baum_welch_pass, score_texts
from jobtide.llm.queries import Corpus, document_likelihoods
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    tokenize_words,
)

SYMBOLS = [[2, 0], [1], [3, 1, 1, 2, 0], [0, 3], [2, 2, 1]]


@pytest.fixture
def model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(22).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


def concat_sequences(sequences: list[list[int]]) -> PackedSequences:
    return PackedSequences(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )


def compute_path_probabilities(
    model: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(model.transitions[transition] for transition in pairwise(path))
        * math.prod(model.emissions[emission] for emission in zip(symbols, path))
        for path in product(range(3), repeat=len(symbols))
    }


def assert_matches_reference_counts(
    result: list, documents: list[tuple], is_held_out
) -> None:
    tokenized_docs = [
        (doc_id, [*tokenize_words(text), None]) for doc_id, text in documents
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokenized_docs:
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                num_in_vocab,
                total,
                pytest.approx(unigram_score, rel=1e-9),
            )
        )
    assert sorted((row[:6] for row in result), key=str) == sorted(expected, key=str)
    assert all(-math.inf < row.score < 0 for row in result)


def test_forward_algorithm_matches_brute_force(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, symbols).values()))
        for symbols in SYMBOLS
    ]
    assert model.log10_likelihoods(concat_sequences(SYMBOLS)) == pytest.approx(expected)


def test_expected_counts_match_brute_force(model):
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SYMBOLS:
        path_probs = compute_path_probabilities(model, symbols)
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected, (row_indices, [*path, *path]), prob / sum(path_probs.values())
            )
    assert model.expected_counts(concat_sequences(SYMBOLS)) == pytest.approx(expected)


def test_baum_welch_aggregates_counts_across_partitions(spark, model):
    rows = [(np.array(symbols, SYMBOL_TYPE).tobytes(),) for symbols in SYMBOLS * 20]
    trained = baum_welch_pass(spark.createDataFrame(rows, "symbols binary"), model)
    sequences = concat_sequences(SYMBOLS * 20)
    expected = HiddenMarkovModel.from_counts(model.expected_counts(sequences))
    for name in ("start", "transitions", "emissions"):
        assert getattr(trained, name) == pytest.approx(getattr(expected, name))
    assert (
        trained.log10_likelihoods(sequences).sum()
        > model.log10_likelihoods(sequences).sum()
    )


def test_scores_edge_cases_with_mostly_out_of_vocabulary_words(spark):
    rng = random.Random(23)
    rows = list(
        enumerate(
            [None, "", " \t", "É é A\x0ba b", "x" * 100_000, generate_text(rng, 20_000)]
        )
    )
    rows += [
        (i, generate_text(rng, rng.randrange(30), rng.choice(["en", "de"])))
        for i in range(10, 70)
    ]
    rows += [rows[-1], rows[-2], (None, "no id"), (None, None)]
    extra_columns = {name: F.lit(1) for name in ("held_out", "row", "score")}
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    result = score_texts(
        df, F.col("doc_id") % 3 == 0, states=2, passes=2, frequent_words=5
    ).collect()
    assert_matches_reference_counts(
        result, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )


def test_handles_empty_training_set(spark):
    result = score_texts(
        make_documents_df(spark, ["a b", None]), F.lit(True), passes=1
    ).collect()
    assert_matches_reference_counts(result, [(0, "a b"), (1, None)], lambda _: True)
    assert score_texts(make_documents_df(spark, []), passes=1).collect() == []


def test_hmm_outperforms_unigram_baseline_on_held_out_sample_data(spark, sample_data):
    result = document_likelihoods(spark, sample_data).collect()
    documents = (
        Corpus(spark, sample_data)["documents"].select("doc_id", "text").collect()
    )
    assert_matches_reference_counts(
        result, documents, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    held_out = [row for row in result if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )
