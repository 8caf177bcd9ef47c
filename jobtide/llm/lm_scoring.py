"""Text scoring with a hidden Markov language model trained on the corpus itself using Baum-Welch.

The states emit the most frequent words, an end-of-text symbol, and one symbol shared by all rare words. Rare word
probabilities come from a join against a table of exact counts. This keeps the broadcast model at a fixed size
without limiting the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_segments,
    unpack,
)
from jobtide.llm.hidden_markov import HiddenMarkovModel, PackedSequences
from jobtide.llm.shipping import broadcast_model
from jobtide.llm.staging import temporary_staging
from jobtide.llm.words import split_words
from jobtide.runtime import materialize

SYMBOL_TYPE = np.uint16
END, RARE, FIRST_WORD = 0, 1, 2
# Words below this count train the rare-word symbol, which is also used for out-of-vocabulary words.
MIN_FREQUENT_COUNT = 3
MAX_FREQUENT_BYTES = 64
# Counting needs little memory, and larger slices have a lower ratio of distinct words to total words.
COUNTING_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Training `counts` for all words, the `frequent` subset of words, and per-symbol counts."""

    counts: DataFrame
    frequent: pa.Array
    symbol_counts: np.ndarray
    rare_words: int

    @property
    def tokens(self) -> int:
        return int(self.symbol_counts.sum())

    @property
    def distinct_tokens(self) -> int:
        return len(self.frequent) + self.rare_words + int(self.symbol_counts[END] > 0)


def score_texts(
    documents: DataFrame,
    held_out: Column | None = None,
    states: int = 8,
    passes: int = 4,
    frequent_words: int = 60_000,
    seed: int = 0,
) -> DataFrame:
    """Run `passes` Baum-Welch iterations on the rows that are not `held_out`, then score every `text` in full.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus-wide), and two log10 probabilities:
    `base_score` from an add-one unigram model, and `score` from the hidden Markov model, with its `perplexity`.

    Null text is treated as empty and has only the end-of-text token. A null `held_out` is treated as false.
    Duplicate rows and rows with null ids are trained on and returned like any other. With no training rows, every
    token is unknown. Other columns are ignored, and empty input yields an empty result.
    """
    if not 0 <= frequent_words <= np.iinfo(SYMBOL_TYPE).max - FIRST_WORD:
        raise ValueError(
            f"frequent_words must leave the symbols within 16 bits, which {frequent_words} does not"
        )
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), is_held_out.alias("held_out"), "text"
    )
    is_training = ~F.col("held_out")
    with temporary_staging(documents.sparkSession, "lm-scoring") as staging:
        word_counts = staging.store(_count_words(texts.filter(is_training)), "words")
        vocabulary = _build_vocabulary(
            word_counts, texts.filter(is_training).count(), frequent_words
        )
        encoded = staging.store(_encode_texts(texts, vocabulary.frequent), "symbols")
        model = HiddenMarkovModel.initial(vocabulary.symbol_counts, states, seed)
        for _ in range(passes):
            model = baum_welch_pass(encoded.filter(is_training), model)
        return materialize(_score_texts(encoded, model, vocabulary))


def baum_welch_pass(encoded: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """Re-estimate the model from the expected counts of all rows' packed `symbols`, summed across partitions."""
    model_broadcast = broadcast_model(encoded.sparkSession, model)
    state_cols = [f"state_{state}" for state in range(len(model.start))]
    shape = (1 + len(state_cols) + len(model.emissions), len(state_cols))

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in split_batches_by_bytes(batches, "symbols"):
            counts += model_broadcast.value.expected_counts(
                PackedSequences(*unpack(batch["symbols"], SYMBOL_TYPE))
            )
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([rows, *counts[rows].T], ["row", *state_cols])

    schema = ", ".join(["row long", *(f"{column} double" for column in state_cols)])
    rows, *sums = (
        encoded.select("symbols")
        .mapInArrow(compute_expected_counts, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    model_broadcast.destroy()
    totals = np.zeros(shape)
    totals[rows.to_numpy()] = np.transpose([column.to_numpy() for column in sums])
    return HiddenMarkovModel.from_counts(totals)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", COUNTING_SLICE_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {"word": words.vocabulary, "seen": np.bincount(words.codes)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, seen long"
    )
    return partial_counts.groupBy("word").agg(F.sum("seen").alias("seen"))


def _build_vocabulary(
    word_counts: DataFrame, num_texts: int, frequent_words: int
) -> Vocabulary:
    eligible = word_counts.filter(
        (F.col("seen") >= MIN_FREQUENT_COUNT)
        & (F.octet_length("word") <= MAX_FREQUENT_BYTES)
    )
    top_words = (
        eligible.orderBy(F.desc("seen"), "word")
        .limit(frequent_words)
        .toArrow()
        .sort_by("word")
    )
    num_distinct, num_words = word_counts.agg(F.count("*"), F.sum("seen")).first()
    top_counts = top_words["seen"].to_numpy()
    symbol_counts = np.concatenate(
        [[num_texts, (num_words or 0) - top_counts.sum()], top_counts]
    )
    return Vocabulary(
        word_counts,
        top_words["word"].combine_chunks(),
        symbol_counts,
        num_distinct - len(top_words),
    )


def _encode_texts(texts: DataFrame, frequent_vocab: pa.Array) -> DataFrame:
    """Encode each text as packed `symbols` and an array of `rare_words`, with a unique `row` id.

    Partitions are sorted by length so that the forward-backward recursions can advance many sequences per step.
    """
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_vocab)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = split_words(pc.ascii_lower(batch["text"]))
            vocab_indices = (
                pc.index_in(words.vocabulary, vocab_broadcast.value)
                .fill_null(RARE - FIRST_WORD)
                .to_numpy()
            )
            symbols = (vocab_indices + FIRST_WORD).astype(SYMBOL_TYPE)[words.codes]
            rare_positions = np.flatnonzero(symbols == RARE)
            offsets = lengths_to_offsets(words.lengths)
            rare_offsets = pa.array(
                np.searchsorted(rare_positions, offsets), pa.int32()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": pack_segments(
                        np.insert(symbols, offsets[1:], END), words.lengths + 1
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, words.vocabulary.take(words.codes[rare_positions])
                    ),
                }
            )

    encoded = texts.mapInArrow(
        encode_batches,
        "doc_id long, held_out boolean, symbols binary, rare_words array<string>",
    )
    return encoded.sortWithinPartitions(F.length("symbols")).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _score_texts(
    encoded: DataFrame, model: HiddenMarkovModel, vocabulary: Vocabulary
) -> DataFrame:
    """Combine the symbol scores with each rare word's add-one smoothed probability given the rare-word symbol."""
    rare_stats = (
        encoded.select("row", F.explode("rare_words").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("seen") + 1)).alias("rare_log_counts"),
        )
    )
    joined = _score_symbols(encoded, model, vocabulary).join(rare_stats, "row", "left")
    base_log_normalizer = np.log10(
        vocabulary.tokens + vocabulary.distinct_tokens + 1
    ).item()
    rare_log_normalizer = np.log10(
        vocabulary.symbol_counts[RARE] + vocabulary.rare_words + 1
    ).item()
    num_tokens = F.col("n_tokens")
    rare_log_counts = F.coalesce("rare_log_counts", F.lit(0.0))
    score = (
        F.col("likelihood") + rare_log_counts - F.col("n_rare") * rare_log_normalizer
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") + rare_log_counts - num_tokens * base_log_normalizer
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / num_tokens).alias("perplexity"),
    )


def _score_symbols(
    encoded: DataFrame, model: HiddenMarkovModel, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the log10 `likelihood` of each text's symbols, and count statistics for its non-rare tokens."""
    non_rare_counts = vocabulary.symbol_counts.copy()
    non_rare_counts[RARE] = 0
    model_broadcast = broadcast_model(
        encoded.sparkSession, (model, np.log10(non_rare_counts + 1))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained_model, log_counts = model_broadcast.value
        for batch in split_batches_by_bytes(batches, "symbols"):
            symbols, lengths = unpack(batch["symbols"], SYMBOL_TYPE)
            segment_ids = lengths_to_segment_ids(lengths)
            weights = log_counts[symbols]
            yield pa.record_batch(
                {name: batch[name] for name in ("row", "doc_id", "held_out")}
                | {
                    "n_tokens": lengths,
                    "n_rare": np.bincount(
                        segment_ids[symbols == RARE], minlength=len(batch)
                    ),
                    "known": np.bincount(
                        segment_ids[weights > 0], minlength=len(batch)
                    ),
                    "log_counts": np.bincount(segment_ids, weights),
                    "likelihood": trained_model.log10_likelihoods(
                        PackedSequences(symbols, lengths)
                    ),
                }
            )

    metrics_schema = (
        "n_tokens long, n_rare long, known long, log_counts double, likelihood double"
    )
    return encoded.drop("rare_words").mapInArrow(
        score_batches, f"row long, doc_id long, held_out boolean, {metrics_schema}"
    )
