"""Predefined corpus queries over a dataset directory, and the settings they share with the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import pages
from jobtide.llm.columns import argmax_label
from jobtide.llm.examples import assign_fold
from jobtide.llm.jaccard import cluster_similar_texts
from jobtide.llm.language import (
    LanguageProfiles,
    identify_languages,
    is_accepted_language,
)
from jobtide.llm.licenses import scan_licenses
from jobtide.llm.lm_scoring import score_texts
from jobtide.llm.mixing import DomainClassifier, fit_mixture
from jobtide.llm.packing import pack_pieces
from jobtide.llm.prefix_forest import find_nearest_neighbours
from jobtide.llm.sharding import assign_shards, shard_for_key
from jobtide.llm.tokenization import tokenize_into_pieces
from jobtide.llm.toxicity import ToxicityModel, fit_toxicity_model
from jobtide.llm.vector_dedup import near_duplicate_vectors

SHARDS, RECORD_HEADER_BYTES = 40, 16
NEIGHBOURS, QUERY_EVERY = 20, 20
TOXICITY_FOLDS = 5
TOXICITY_TEST_FOLD = 0
TOXIC_SCORE = 0.5
SCORING_FOLDS, SCORING_TEST_FOLD = 7, 2
LANGUAGES = ("en", "de", "fr", "es")
# Target token share per domain. High-quality text is split by language; all low-quality text shares one domain.
LOW_QUALITY_DOMAIN = "low_quality"
DOMAIN_WEIGHTS = {
    "en": 0.46,
    "de": 0.19,
    "fr": 0.19,
    "es": 0.12,
    LOW_QUALITY_DOMAIN: 0.04,
}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


class Corpus:
    """Provides the tables in a dataset directory and the models trained on them.

    The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `pages` (page_id,
    url, html) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def toxicity_model(self) -> ToxicityModel:
        """Train the toxicity model, holding out the labels of one fold for evaluation."""
        train_labels = self["labels"].filter(
            assign_fold("doc_id", TOXICITY_FOLDS) != TOXICITY_TEST_FOLD
        )
        return fit_toxicity_model(
            self["documents"],
            train_labels.select("doc_id", F.col("toxic").alias("label")),
        )

    def language_profiles(self) -> LanguageProfiles:
        documents = self["documents"]
        return LanguageProfiles.fit(
            documents,
            documents.select("doc_id", F.col("lang").alias("label")),
            LANGUAGES,
        )

    def domain_classifier(self) -> DomainClassifier:
        documents = self["documents"]
        quality = F.col("quality")
        labels = (
            self["labels"]
            .select("doc_id", "quality")
            .distinct()
            .join(documents.select("doc_id", "lang"), "doc_id")
        )
        domain = F.when(quality == 1, F.col("lang")).when(
            quality == 0, LOW_QUALITY_DOMAIN
        )
        return DomainClassifier.fit(
            documents,
            labels.select("doc_id", domain.alias("label")),
            list(DOMAIN_WEIGHTS),
        )


def document_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces, each with its token `ids` and their CRC32 checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    pieces = tokenize_into_pieces(documents, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence assignment of each document piece, with a checksum instead of its token ids."""
    return pack_pieces(
        document_pieces(documents, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their restrictiveness category and the matching sentence ids."""
    scanned = scan_licenses(Corpus(spark, data_dir)["documents"])
    return scanned.select("doc_id", "licenses", "license_category", "sentence_ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after resharding to 41.

    `size` is the record size in bytes: the text plus a 16-byte header. Null text is treated as empty.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = F.octet_length(content).cast("long") + RECORD_HEADER_BYTES
    checksum = F.crc32(content)
    records = Corpus(spark, data_dir)["documents"].select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(records, SHARDS, tie_breakers=["size", "text_crc32"])
    shard_after_resize = shard_for_key("doc_id", SHARDS + 1).alias("grown_shard")
    return sharded.select(
        *records.columns, F.lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = Corpus(spark, data_dir)["embeddings"]
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sample counts that match the target domain weights while preserving corpus size."""
    corpus = Corpus(spark, data_dir)
    sampled = fit_mixture(
        corpus.domain_classifier().memberships(corpus["documents"]), DOMAIN_WEIGHTS
    ).draw()
    posteriors = (
        F.col("posterior")[i].alias(f"posterior_{domain}")
        for i, domain in enumerate(DOMAIN_WEIGHTS)
    )
    domain = argmax_label(list(DOMAIN_WEIGHTS), F.col("posterior")).alias("domain")
    return sampled.select("doc_id", "n_tokens", domain, *posteriors, "rate", "copies")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    corpus = Corpus(spark, data_dir)
    held_out = (
        assign_fold("doc_id", TOXICITY_FOLDS)
        .eqNullSafe(TOXICITY_TEST_FOLD)
        .alias("held_out")
    )
    scored = corpus["documents"].select(
        "doc_id", held_out, corpus.toxicity_model().score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a `page_id` or a `doc_id`.

    Pages use their markup and URL as additional signals. Documents have no markup and use `source` as the host.
    `kept` indicates whether the row passes the corpus language filter.
    """
    corpus = Corpus(spark, data_dir)
    html = F.col("html")
    page_texts = corpus["pages"].select(
        "page_id",
        pages.extract_visible_text(html).alias("text"),
        pages.extract_declared_language(html).alias("declared"),
        pages.extract_host(F.col("url")).alias("host"),
    )
    document_texts = corpus["documents"].select(
        "doc_id", "text", F.col("source").alias("host")
    )
    texts = document_texts.unionByName(page_texts, allowMissingColumns=True)
    passthrough_cols = ["doc_id", "page_id", "host", "declared"]
    identified = identify_languages(
        texts,
        corpus.language_profiles(),
        passthrough_cols,
        declared="declared",
        host="host",
    )
    return identified.withColumn("kept", is_accepted_language(LANGUAGES))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, returning one row per piece."""
    return packing_plan(Corpus(spark, data_dir)["documents"])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model and a unigram model trained on 6 of 7 folds."""
    return score_texts(
        Corpus(spark, data_dir)["documents"],
        assign_fold("doc_id", SCORING_FOLDS) == SCORING_TEST_FOLD,
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9), its cluster and whether to retain it."""
    return near_duplicate_vectors(Corpus(spark, data_dir)["embeddings"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 75% on 5-word shingles."""
    return cluster_similar_texts(Corpus(spark, data_dir)["documents"])
