"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory with the labelled tables used to
train its models. Every stage except the last returns a subset of `docs` with the same schema.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm.jaccard import deduplicate_similar_texts
from jobtide.llm.language import filter_by_language
from jobtide.llm.mixing import fit_mixture
from jobtide.llm.packing import pack_pieces
from jobtide.llm.queries import (
    DOMAIN_WEIGHTS,
    LANGUAGES,
    SEQUENCE_TOKENS,
    TOXIC_SCORE,
    Corpus,
    document_pieces,
)
from jobtide.llm.staging import SMALL_ARROW_BATCH_CONF, StagingArea

# Fraction of tokens to keep in the mixture. Documents are never repeated, so weights are met by downsampling.
MIXTURE_BUDGET = 0.6


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are kept.

    Scoring runs lazily when the caller writes the result, so the small Arrow batch config stays set on the session.
    """
    for key, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, value)
    return docs.filter(Corpus(spark, sf_dir).toxicity_model().score() < TOXIC_SCORE)


def drop_other_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in a corpus language or contain no letters, including null and empty texts."""
    return filter_by_language(
        docs, Corpus(spark, sf_dir).language_profiles(), LANGUAGES, host="source"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar texts, keeping the document with the smallest id in each group."""
    return deduplicate_similar_texts(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the domain weights. Texts with no words are dropped."""
    memberships = Corpus(spark, sf_dir).domain_classifier().memberships(docs)
    return fit_mixture(
        memberships, DOMAIN_WEIGHTS, MIXTURE_BUDGET, max_rate=1.0
    ).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece, with its position and token `ids`.

    Use `assemble_sequences` to get one row per sequence. A null text produces only the end token.
    """
    return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_other_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and read back."""
    staging = StagingArea(spark, "corpus-pipeline")
    docs = Corpus(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = staging.store(stage(spark, docs, sf_dir), name)
    return docs
