"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression on words and word prefixes. Some identity terms appear mostly in abusive
training texts, so a naive model learns to treat the terms themselves as toxic. To reduce this bias, each labelled
sentence that mentions a group is paired with a counterfactual about another group, and the difference between
their logits is penalized.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.batches import (
    split_batches_by_bytes,
    slice_by_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_segments,
    concat_ranges,
    run_start_mask,
    unpack,
)
from jobtide.llm.examples import sample_distinct_texts
from jobtide.llm.logistic import SparseMatrix, fit_paired_logistic, sigmoid
from jobtide.llm.staging import StagingArea, temporary_staging
from jobtide.llm.words import EncodedWords, normalize_letters, split_words

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "hispanic",
        "indigenous",
    ),
    ("mexican", "chinese", "indian", "american", "nigerian", "brazilian", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
MAX_TERM_LENGTH = 32
# Maximum count per term per text; further occurrences are ignored.
TERM_COUNT_CAP = 3
# A term is a candidate if its G statistic exceeds the chi-squared critical value at p = 0.001.
MIN_G_STATISTIC = 10.83
EXPLAINED_SHARE = 0.9
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
SPARSE_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("count", "i1")])


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with one weight per term. Terms ending in a space are whole words; the rest are prefixes.

    Weights are non-negative, so surrounding an abusive passage with benign text cannot mask it.
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        logits = np.full(len(texts), self.bias)
        terms = pa.array(self.terms, pa.string())
        weights = np.array(self.weights)
        for span in slice_by_bytes(texts):
            _, rows, columns, counts = _count_terms(texts[span], terms)
            logits[span] += np.bincount(
                rows, counts * weights[columns], span.stop - span.start
            )
        return sigmoid(logits)

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the toxicity probability of each full text, computed without a shuffle.

        The score depends only on the text, so duplicate rows score the same and other columns are ignored. Null
        or empty text gets the minimum score, the same as text with no known terms.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 5.0,
    l1_penalty: float = 0.5,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on at most `max_examples` distinct texts whose `label` in `labels` is 1 (toxic) or 0.

    Spark counts all terms in those texts and keeps the ones significantly associated with the label. The model is
    fitted on the driver, where the counts take five bytes per term present in an example or in one of at most
    `max_examples` counterfactual pairs. `pairing` weights a pair's squared logit difference relative to an example's
    log loss, and `l1_penalty` controls feature selection.

    Null ids, texts and labels are skipped. Texts are deduplicated, and conflicting labels resolve to toxic. If there
    are no toxic examples, the model classifies no text as toxic.
    """
    with temporary_staging(documents.sparkSession, "toxicity") as staging:
        examples = staging.store(
            sample_distinct_texts(documents, labels, max_examples), "examples"
        )
        terms = _select_significant_terms(examples, staging)
        vectorized = _vectorize_examples(examples, terms).toArrow().sort_by("digest")
        pairs = _compute_counterfactual_differences(examples, terms, identity_terms)
        differences = pairs.orderBy("draw", "counts").limit(max_examples).toArrow()

    is_toxic = vectorized["label"].to_numpy() == 1
    counts, deltas = (
        _build_sparse_matrix(table["counts"], len(terms))
        for table in (vectorized, differences)
    )
    weights, bias = fit_paired_logistic(counts, is_toxic, deltas, pairing, l1_penalty)
    return ToxicityModel(
        tuple(terms.filter(weights > 0).to_pylist()),
        tuple(weights[weights > 0].tolist()),
        bias,
    )


class IdentityTermSwapper:
    """Generates counterfactual sentences by replacing identity terms with others from the same category."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        categories = [
            [term.lower() for term in category]
            for category in identity_terms
            if len(category) > 1
        ]
        self.others = {
            term: category[i + 1 :] + category[:i]
            for category in categories
            for i, term in enumerate(category)
        }
        self.any_term = "|".join(
            map(re.escape, sorted(self.others, key=len, reverse=True))
        )
        self.whole_term = re.compile(rf"\b(?:{self.any_term})\b")

    def pairs(self, texts: pa.Array) -> Iterator[tuple[int, str, str]]:
        """Yield (hash, sentence, counterfactual) for each sentence that contains an identity term.

        The sentence hash determines the replacement terms.
        """
        if not self.others:
            return
        lowercased = pc.utf8_lower(texts)
        for text in lowercased.filter(
            pc.match_substring_regex(lowercased, self.any_term)
        ).to_pylist():
            for sentence in filter(
                self.whole_term.search, SENTENCE_PATTERN.findall(text)
            ):
                sentence_hash = zlib.crc32(sentence.encode())
                yield sentence_hash, sentence, self._swap(sentence, sentence_hash)

    def _swap(self, sentence: str, sentence_hash: int) -> str:
        return self.whole_term.sub(
            lambda match: self.others[match[0]][
                sentence_hash % len(self.others[match[0]])
            ],
            sentence,
        )


def _count_terms(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms and their capped per-text counts in COO format (rows, columns, values).

    If `terms` is None, all terms found in `texts` are counted.
    """
    words = split_words(normalize_letters(texts))
    terminated_words = pc.binary_join_element_wise(words.vocabulary, " ", "")
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    eligible_codes = [
        np.flatnonzero(word_lengths >= min_length)
        for min_length in (*PREFIX_LENGTHS, 0)
    ]
    prefix_specs = zip(eligible_codes, (*PREFIX_LENGTHS, MAX_TERM_LENGTH))
    candidates = pa.concat_arrays(
        [
            pc.utf8_slice_codeunits(terminated_words.take(source_codes), 0, stop)
            for source_codes, stop in prefix_specs
        ]
    )
    terms = candidates.unique() if terms is None else terms
    columns = pc.index_in(candidates, terms).fill_null(-1).to_numpy()
    source_codes = np.concatenate(eligible_codes)[columns >= 0]
    columns = columns[columns >= 0]

    columns_by_word = columns[np.argsort(source_codes, kind="stable")]
    terms_per_word = np.bincount(source_codes, minlength=len(word_lengths))
    (rows, codes), num_columns = _deduplicate_by_bigram(words, terms_per_word > 0), max(
        1, len(terms)
    )
    flat_indices = (
        np.repeat(rows, terms_per_word[codes]) * num_columns
        + columns_by_word[
            concat_ranges(
                lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes]
            )
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        terms,
        flat_indices // num_columns,
        flat_indices % num_columns,
        np.minimum(counts, TERM_COUNT_CAP),
    )


def _deduplicate_by_bigram(
    words: EncodedWords, vocab_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and code of each word selected by `vocab_mask`, once per distinct preceding word.

    This keeps repeated passages within a text from inflating term counts.
    """
    positions = np.flatnonzero(vocab_mask[words.codes])
    radix = len(vocab_mask) + 1
    rows = lengths_to_segment_ids(words.lengths)[positions]
    previous_codes = np.where(
        positions == lengths_to_offsets(words.lengths)[rows],
        radix - 1,
        words.codes[positions - 1],
    )
    bigram_keys = np.sort(
        (rows * radix + previous_codes) * radix + words.codes[positions]
    )
    bigram_keys = bigram_keys[run_start_mask(bigram_keys)]
    return bigram_keys // radix**2, bigram_keys % radix


def _diff_term_counts(
    before: pa.Array, after: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero term count differences, `before` minus `after`, in COO format (rows, columns, values)."""
    _, rows, columns, counts = _count_terms(pa.concat_arrays([before, after]), terms)
    num_columns = max(1, len(terms))
    flat_indices, inverse = np.unique(
        rows % len(before) * num_columns + columns, return_inverse=True
    )
    deltas = np.bincount(inverse, np.where(rows < len(before), counts, -counts))
    return *np.divmod(flat_indices[deltas != 0], num_columns), deltas[deltas != 0]


def _pack_sparse_rows(
    num_rows: int, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Pack COO entries into one binary value for each of `num_rows` rows. Entries must be sorted by row."""
    entries = np.empty(len(rows), SPARSE_ENTRY_DTYPE)
    entries["column"], entries["count"] = columns, counts
    return pack_segments(entries, np.bincount(rows, minlength=num_rows))


def _build_sparse_matrix(packed: pa.ChunkedArray, num_columns: int) -> SparseMatrix:
    """Convert packed rows to a column-major sparse matrix, one slice at a time to limit peak memory."""

    def iter_chunks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for span in slice_by_bytes(packed):
            entries, lengths = unpack(packed[span], SPARSE_ENTRY_DTYPE)
            yield span.start + lengths_to_segment_ids(lengths), entries[
                "column"
            ], entries["count"]

    sizes = sum(
        (
            np.bincount(columns, minlength=num_columns)
            for _, columns, _ in iter_chunks()
        ),
        np.zeros(num_columns, np.int64),
    )
    return SparseMatrix.from_cells(len(packed), sizes, iter_chunks())


def _select_significant_terms(examples: DataFrame, staging: StagingArea) -> pa.Array:
    """Return the terms significantly overrepresented in toxic texts, ordered by descending G statistic.

    A prefix is dropped if a single longer term accounts for nearly all of its toxic occurrences, since it would
    only add matches on benign words.
    """

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            terms, rows, columns, counts = _count_terms(batch["text"], None)
            is_toxic = (batch["label"].to_numpy() == 1)[rows]
            metrics = {
                "toxic": counts * is_toxic,
                "clean": counts * ~is_toxic,
                "toxic_texts": is_toxic,
            }
            sums = {
                name: np.bincount(columns, values, len(terms)).astype(np.int64)
                for name, values in metrics.items()
            }
            yield pa.record_batch({"term": terms} | sums)

    partial_counts = examples.mapInArrow(
        count_terms_by_label, "term string, toxic long, clean long, toxic_texts long"
    )
    counts = staging.store(
        partial_counts.groupBy("term").sum().toDF(*partial_counts.columns), "terms"
    )
    total_toxic, total_clean = (
        (value or 0) + 1 for value in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    g_statistic = 2 * (
        _g_test_term(toxic, pooled_rate * total_toxic)
        + _g_test_term(clean, pooled_rate * total_clean)
    )
    significant = counts.filter(
        (F.col("toxic_texts") > 1)
        & (toxic > pooled_rate * total_toxic)
        & (g_statistic > MIN_G_STATISTIC)
    )
    ranked = significant.orderBy(g_statistic.desc(), F.length("term").desc(), "term")
    toxic_counts = dict(ranked.select("term", "toxic").collect())
    prefixes = (
        (term[:stop], count)
        for term, count in toxic_counts.items()
        for stop in range(len(term))
    )
    redundant_prefixes = {
        prefix
        for prefix, count in prefixes
        if count >= EXPLAINED_SHARE * toxic_counts.get(prefix, 0)
    }
    return pa.array(
        [term for term in toxic_counts if term not in redundant_prefixes], pa.string()
    )


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _vectorize_examples(examples: DataFrame, terms: pa.Array) -> DataFrame:
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            counts = _pack_sparse_rows(
                len(batch), *_count_terms(batch["text"], terms)[1:]
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "label": batch["label"], "counts": counts}
            )

    return examples.mapInArrow(
        vectorize_batches,
        examples.select("digest", "label", F.lit(b"").alias("counts")).schema,
    )


def _compute_counterfactual_differences(
    examples: DataFrame, terms: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the term count differences between each sentence and its counterfactual, omitting all-zero rows."""
    swapper = IdentityTermSwapper(identity_terms)

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            if pairs := list(swapper.pairs(batch["text"])):
                sentence_hashes, sentences, counterfactuals = map(pa.array, zip(*pairs))
                rows, columns, deltas = _diff_term_counts(
                    sentences, counterfactuals, terms
                )
                counts = _pack_sparse_rows(len(pairs), rows, columns, deltas)
                yield pa.record_batch({"draw": sentence_hashes, "counts": counts}).take(
                    np.unique(rows)
                )

    return examples.select("text").mapInArrow(
        compute_deltas, "draw long, counts binary"
    )
