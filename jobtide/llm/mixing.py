"""Corpus resampling to target domain weights under soft domain membership, using built-in expressions.

A classifier assigns each document a posterior over the domains. A document of t tokens sampled at rate r
contributes r * t * posterior tokens to them, and the rates are fitted so that the totals match the targets.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.columns import hash_bucket, softmax, total, unique_column_name
from jobtide.llm.examples import sample_labelled_documents
from jobtide.runtime import broadcast_if_small, materialize

log = logging.getLogger(__name__)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
SMOOTHING = 0.1
L2_PENALTY = 1e-9
STEPS_PER_CHECKPOINT = 8
SAMPLING_RESOLUTION = 1 << 40


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words. `weights` holds the per-domain `log_likelihoods` of each observed `feature`."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    features: int
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_examples: int = 20_000,
        num_features: int = 1 << 17,
    ) -> "DomainClassifier":
        """Fit on the word counts of at most `max_examples` documents whose `label` in `labels` is one of `domains`.

        A domain with no examples gets a uniform word distribution.
        """
        label = F.col("label")
        examples = materialize(
            sample_labelled_documents(
                documents, labels.filter(label.isin(*domains)), max_examples
            )
        )
        domain_counts = F.array(*(F.count_if(label == domain) for domain in domains))
        words = _hash_word_features(examples, "label", num_features).dropna()
        counts = materialize(
            words.groupBy("feature").agg(domain_counts.alias("counts"))
        )
        domain_sizes = _collect_sums(
            counts, [F.col("counts")[i] for i in range(len(domains))]
        )
        likelihoods = [
            (F.col("counts")[i] + SMOOTHING) / (size + SMOOTHING * num_features)
            for i, size in enumerate(domain_sizes)
        ]
        weights = counts.select(
            "feature", F.array(*map(F.log, likelihoods)).alias("log_likelihoods")
        )
        log_priors = tuple(
            math.log(count + 1) for count in examples.agg(domain_counts).first()[0]
        )
        return cls(tuple(domains), log_priors, num_features, weights)

    def memberships(self, documents: DataFrame, evidence_words: int = 20) -> DataFrame:
        """Classify full texts, returning `doc_id`, `n_tokens` (word count) and `posterior` (per-domain probabilities).

        Words are not independent, so a text's mean log-likelihood is weighted as at most `evidence_words` words.
        This keeps the membership of a mixed text soft at any length. Null or empty text gets zero tokens and the prior.
        Rows that share a `doc_id`, including null, are treated as one document. Other columns are ignored.
        """
        domain_indices = range(len(self.domains))
        words = _hash_word_features(documents, "doc_id", self.features)
        sums = (
            words.join(broadcast_if_small(self.weights), "feature", "left")
            .groupBy("doc_id")
            .agg(
                F.count("feature").alias("n_tokens"),
                F.array(
                    *(
                        F.coalesce(F.sum(F.col("log_likelihoods")[i]), F.lit(0.0))
                        for i in domain_indices
                    )
                ).alias("sums"),
            )
        )
        damping = evidence_words / F.greatest("n_tokens", F.lit(evidence_words))
        logits = F.array(
            *(F.col("sums")[i] * damping + self.log_priors[i] for i in domain_indices)
        )
        return sums.select("doc_id", "n_tokens", softmax(logits).alias("posterior"))


@dataclass(frozen=True)
class Mixture:
    """Domain memberships with their fitted sampling `rate`, plus target and expected token counts per domain."""

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    converged: bool

    def draw(self, seed: int = 0) -> DataFrame:
        """Return the rates with `copies`, an unbiased stochastic rounding of each rate based on a hash of the id."""
        uniform = (
            hash_bucket(SAMPLING_RESOLUTION, F.lit(seed), "doc_id")
            / SAMPLING_RESOLUTION
        )
        return self.rates.withColumn(
            "copies", F.floor(F.col("rate") + uniform).cast("int")
        )

    def resample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row of `documents` once per sampled copy of its document, with the same columns."""
        join_key = unique_column_name(documents, "drawn_id")
        copies_col = unique_column_name(documents, "copies")
        copy_counts = (
            self.draw(seed)
            .filter(F.col("copies") > 0)
            .select("doc_id", "copies")
            .toDF(join_key, copies_col)
        )
        sampled = documents.join(
            broadcast_if_small(copy_counts), F.col("doc_id").eqNullSafe(F.col(join_key))
        )
        return sampled.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        ).drop(join_key, copies_col)


def fit_mixture(
    memberships: DataFrame,
    targets: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 60,
) -> Mixture:
    """Fit per-document sampling rates in [0, `max_rate`] by projected gradient descent on the squared target error.

    `targets` gives the domain weights in `posterior` order, and `budget` the mixture size as a multiple of the
    corpus token count. Rates start equal, and equal posteriors keep equal rates. The error is weighted by the
    inverse of the domain overlap matrix, so a step size of 1 is safe and few steps are usually needed. The rates
    stay distributed: each step applies one projection and collects one sum per domain.

    The fit has converged when every domain's error is within `tolerance`, as a fraction of the budget. Infeasible
    targets log a warning and return the closest mixture reached. Documents with no tokens get rate 0, and empty
    input yields an empty mixture.
    """
    weights = np.array(list(targets.values()), float)
    if not (
        np.isfinite(weights).all()
        and (weights >= 0).all()
        and weights.sum() > 0
        and min(budget, max_rate) > 0
    ):
        raise ValueError(
            "Weights must be finite, not negative and not all zero; budget and max_rate positive."
        )
    posteriors = [F.col("posterior")[i] for i in range(len(targets))]
    num_tokens = F.col("n_tokens")
    rate = F.col("rate")

    def clip_rate(value: Column) -> Column:
        return F.when(
            num_tokens > 0,
            F.least(F.greatest(value, F.lit(0.0)), F.lit(float(max_rate))),
        ).otherwise(0.0)

    rates = materialize(
        memberships.select(
            "doc_id", "n_tokens", "posterior", clip_rate(F.lit(budget)).alias("rate")
        )
    )
    overlap = _collect_sums(
        rates, [num_tokens * a * b for a in posteriors for b in posteriors]
    ).reshape(len(posteriors), -1)
    target_tokens = weights / weights.sum() * budget * overlap.sum()
    max_error = tolerance * target_tokens.sum()
    contributions = [rate * num_tokens * posterior for posterior in posteriors]
    expected_tokens = _collect_sums(rates, contributions)
    for step in range(1, max_steps + 1):
        if np.abs(expected_tokens - target_tokens).max() <= max_error:
            break
        coefficients = np.linalg.solve(
            overlap + L2_PENALTY * overlap.sum() * np.eye(len(posteriors)),
            expected_tokens - target_tokens,
        )
        gradient = total(
            posterior * coefficient
            for posterior, coefficient in zip(posteriors, coefficients.tolist())
        )
        rates = rates.withColumn("rate", clip_rate(rate - gradient))
        if step % STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)
        previous_tokens = expected_tokens
        expected_tokens = _collect_sums(rates, contributions)
        if np.abs(expected_tokens - previous_tokens).max() <= max_error / max_steps:
            break
    converged = bool(np.abs(expected_tokens - target_tokens).max() <= max_error)
    mixture = Mixture(
        rates,
        dict(zip(targets, target_tokens.tolist())),
        dict(zip(targets, expected_tokens.tolist())),
        converged,
    )
    if not converged:
        log.warning(
            "The mixture has %s tokens where %s were wanted",
            mixture.expected,
            mixture.wanted,
        )
    return mixture


def _hash_word_features(df: DataFrame, key_col: str, num_features: int) -> DataFrame:
    """Return `key_col` and a hashed `feature` per word (null if there is no word), with at least one per input row."""
    words = df.select(
        key_col, F.explode_outer(F.split("text", WHITESPACE_PATTERN)).alias("word")
    )
    return words.select(
        key_col,
        F.when(F.col("word") != "", hash_bucket(num_features, "word")).alias("feature"),
    )


def _collect_sums(df: DataFrame, exprs: Sequence[Column]) -> np.ndarray:
    return np.array([value or 0 for value in df.agg(*map(F.sum, exprs)).first()], float)
