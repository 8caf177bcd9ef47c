"""Language identification that combines text likelihoods, declared language tags and host-level priors."""

import math
from collections.abc import Iterator, Mapping, Sequence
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
    unpack,
)
from jobtide.llm.columns import (
    argmax_label,
    normalize_weights,
    softmax,
    unique_column_name,
)
from jobtide.llm.examples import sample_labelled_documents
from jobtide.llm.pages import extract_registered_domain, extract_tld
from jobtide.llm.shipping import broadcast_model
from jobtide.llm.staging import StagingArea
from jobtide.llm.words import normalize_letters
from jobtide.runtime import broadcast_if_small, materialize

UNDETERMINED = "und"
# Country-code TLDs, grouped by their predominant language.
TLDS_BY_LANGUAGE = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Multiplier for 32-bit Fibonacci hashing.
FIBONACCI_HASH_MULTIPLIER = 0x9E3779B1
# Each byte appears in three trigrams, so uncorrected likelihoods would count it three times.
TRIGRAM_OVERLAP = 3
# Fraction of a text's trigrams that may come from outside its language, such as names, quotations and noise.
NOISE = 0.02


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-likelihood ratios of hashed byte trigrams, relative to a uniform unknown-language baseline."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        languages: Sequence[str],
        max_examples: int = 20_000,
    ) -> "LanguageProfiles":
        """Fit trigram profiles on up to `max_examples` documents whose `label` in `labels` is one of `languages`.

        A language with no training examples gets a negative log ratio for every trigram.
        """

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) * NUM_BUCKETS, np.int64)
            for batch in split_batches_by_bytes(batches, "text"):
                buckets, sizes = _hash_trigrams(batch["text"])
                np.add.at(
                    counts,
                    np.repeat(batch["place"].to_numpy(), sizes) * NUM_BUCKETS + buckets,
                    1,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        examples = sample_labelled_documents(
            documents, labels.filter(F.col("label").isin(*languages)), max_examples
        )
        label_index = F.array_position(F.lit(list(languages)), F.col("label")) - 1
        partial_counts = examples.select("text", label_index.alias("place")).mapInArrow(
            count_trigrams, "cell long, count long"
        )
        cells, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
        counts = np.bincount(
            cells.to_numpy(), sums.to_numpy(), len(languages) * NUM_BUCKETS
        ).reshape(-1, NUM_BUCKETS)
        frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
        return cls(
            tuple(languages),
            np.log((1 - NOISE) * frequencies * NUM_BUCKETS + NOISE).astype(np.float32),
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a texts-by-languages matrix of log-likelihood ratios, plus a final all-zero column for `und`."""
        result = np.zeros((len(texts), len(self.languages) + 1))
        for row_slice in slice_by_bytes(texts):
            buckets, sizes = _hash_trigrams(texts[row_slice])
            rows = np.flatnonzero(sizes)
            starts = lengths_to_offsets(sizes)[rows]
            for column, ratios in enumerate(self.log_ratios):
                result[row_slice.start + rows, column] = np.add.reduceat(
                    ratios.take(buckets), starts, dtype=float
                )
        return result / TRIGRAM_OVERLAP


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    keep_columns: Sequence[Column | str] = ("doc_id",),
    text: Column | str = "text",
    declared: Column | str | None = None,
    host: Column | str | None = None,
    declared_odds: float = 20.0,
    tld_odds: float = 10.0,
    smoothing: float = 10.0,
    tlds_by_language: Mapping[str, Sequence[str]] = TLDS_BY_LANGUAGE,
) -> DataFrame:
    """Return each row's `keep_columns` with its predicted `language`, posterior `confidence` and `text_language`.

    The posterior is proportional to the product of three factors:

    - the likelihood of the full text under `profiles`, which alone determines `text_language`;
    - `declared_odds` for the language of the `declared` tag, such as `pt-BR`;
    - a leave-one-out prior for the `host`, where all other rows cast soft votes based on the first two factors.
      Votes are smoothed hierarchically from host to registered domain to TLD to corpus. At the corpus level, a
      country-code TLD boosts its language by `tld_odds`. Each parent level has the weight of `smoothing` votes.

    Text that matches no profile is labelled `und`. Text that is null, empty or has no letters gets a null
    `text_language` and is classified from the other evidence. Null or unknown tags are ignored, and rows without a
    host are grouped as one host. Ties go to the earlier language in `profiles`. Duplicate rows each vote and are all
    returned. Result columns overwrite kept columns of the same name, and empty input gives empty output.
    """
    classes = [*profiles.languages, UNDETERMINED]
    staging = StagingArea(df.sparkSession, "language")
    inputs = [
        F.lit(None).cast("string") if column is None else column
        for column in (text, declared, host)
    ]
    input_df = df.select(F.struct(*keep_columns), *inputs).toDF(
        "kept", "text", "declared", "host"
    )
    evidence = staging.store(
        _score_text_and_tag(input_df, profiles, declared_odds), "evidence"
    )
    hosts, corpus_votes = _aggregate_votes_by_host(evidence, len(classes), staging)

    tld = extract_tld(F.col("host"))
    odds = [
        F.when(tld.isin(*tlds_by_language.get(language, ())), tld_odds).otherwise(1.0)
        for language in classes
    ]
    base_prior = normalize_weights(
        F.array(*(factor * (votes + 1) for factor, votes in zip(odds, corpus_votes)))
    )
    joined = evidence.join(
        broadcast_if_small(hosts.withColumn("prior", base_prior)), "host"
    )
    for level in ("suffix_votes", "site_votes", "host_votes"):
        other_votes = F.zip_with(
            level,
            "vote",
            lambda votes, row_vote: F.greatest(votes - row_vote, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            other_votes, "prior", lambda votes, prior: votes + smoothing * prior
        )
        joined = joined.withColumn("prior", normalize_weights(smoothed))

    posterior = softmax(
        F.zip_with("logits", "prior", lambda logit, prior: logit + F.log(prior))
    )
    result = (
        F.col("kept")
        .withField("language", argmax_label(classes, F.col("posterior")))
        .withField("confidence", F.array_max("posterior"))
        .withField("text_language", F.col("text_language"))
    )
    return (
        joined.withColumn("posterior", posterior)
        .select(result.alias("result"))
        .select("result.*")
    )


def is_accepted_language(languages: Sequence[str]) -> Column:
    """Return a predicate for `identify_languages` rows whose text has letters and is in one of `languages`."""
    return F.col("text_language").isNotNull() & F.col("language").isin(*languages)


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str],
    host: str | None = None,
) -> DataFrame:
    """Keep the rows of `documents` whose `text` has letters and is in one of `languages`, preserving all columns.

    Predictions are joined back on a hash of text and host, so ids may be null or duplicated.
    """
    join_key = unique_column_name(documents, "fingerprint")
    fingerprint = F.struct(
        F.xxhash64("text"), F.hash("text"), F.xxhash64(host or F.lit(""))
    )
    predictions = identify_languages(
        documents, profiles, [fingerprint.alias(join_key)], host=host
    )
    rejected = broadcast_if_small(
        materialize(
            predictions.filter(~is_accepted_language(languages))
            .select(join_key)
            .distinct()
        )
    )
    return documents.join(rejected, fingerprint == F.col(join_key), "left_anti")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and the number of trigrams per text."""
    data, lengths = unpack(
        pc.binary_join_element_wise(" ", normalize_letters(texts), " ", ""), np.uint8
    )
    data_u32 = data.astype(np.uint32)
    is_letter = data[1:-1] != ord(" ")
    trigrams = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:])[is_letter]
    buckets = (trigrams * np.uint32(FIBONACCI_HASH_MULTIPLIER)) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.add.reduceat(
        data != ord(" "), lengths_to_offsets(lengths)[:-1], dtype=np.int64
    )


def _score_text_and_tag(
    df: DataFrame, profiles: LanguageProfiles, declared_odds: float
) -> DataFrame:
    """Compute `logits` and a soft `vote` from each row's text and language tag. Rows with neither get a zero vote."""
    broadcast_profiles = broadcast_model(df.sparkSession, profiles)
    classes = [*profiles.languages, UNDETERMINED]

    @F.arrow_udf("array<double>")
    def text_likelihoods(texts: pa.Array) -> pa.Array:
        offsets = pa.array(np.arange(len(texts) + 1) * len(classes), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, broadcast_profiles.value.log_likelihoods(texts).ravel()
        )

    scored = df.select(
        "kept",
        F.lower(F.coalesce("host", F.lit(""))).alias("host"),
        F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]+)", 1)).alias("tag"),
        text_likelihoods("text").alias("likelihoods"),
    )
    tag = F.col("tag")
    likelihoods = F.col("likelihoods")
    tag_log_odds = F.array(
        *(
            F.when(tag == language, math.log(declared_odds))
            for language in profiles.languages
        )
    )
    logits = F.zip_with(
        likelihoods,
        tag_log_odds,
        lambda value, log_odds: value + F.coalesce(log_odds, F.lit(0.0)),
    )
    has_letters = F.exists(likelihoods, lambda value: value != 0)
    zero_vote = F.array_repeat(F.lit(0.0), len(classes))
    return scored.select(
        "kept",
        "host",
        logits.alias("logits"),
        F.when(has_letters | tag.isin(*profiles.languages), softmax(logits))
        .otherwise(zero_vote)
        .alias("vote"),
        F.when(has_letters, argmax_label(classes, likelihoods)).alias("text_language"),
    )


def _aggregate_votes_by_host(
    evidence: DataFrame, num_classes: int, staging: StagingArea
) -> tuple[DataFrame, list[float]]:
    """Return each host's vote totals at the host, registered domain and TLD levels, plus the corpus-wide totals."""

    def sum_votes(column: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0))
                for i in range(num_classes)
            )
        )

    levels = {
        "site": extract_registered_domain(F.col("host")),
        "suffix": extract_tld(F.col("host")),
    }
    hosts = staging.store(
        evidence.groupBy("host")
        .agg(sum_votes("vote").alias("host_votes"))
        .withColumns(levels),
        "hosts",
    )
    joined = hosts
    for level in levels:
        votes = hosts.groupBy(level).agg(
            sum_votes("host_votes").alias(f"{level}_votes")
        )
        joined = joined.join(staging.store(votes, level), level)
    return joined.drop(*levels), hosts.agg(sum_votes("host_votes")).first()[0]
