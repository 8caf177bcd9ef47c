"""Deterministic, size-limited sampling of labelled texts for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.runtime import broadcast_if_small, materialize, get_parallelism


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Assign a fold using the CRC-32 of the id string modulo `num_folds`, so that other tools can reproduce it."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % num_folds


def sample_prefilter(key: str, sample_size: int, population_size: int) -> Column:
    """Return a predicate that keeps the `sample_size` lowest hashes of `population_size` keys, oversampling about 2x.

    Applying it before taking the lowest hashes keeps the sort and shuffle independent of the table size.
    """
    hash_range = min(
        (1 << 64) - 1, (1 << 64) * (2 * sample_size + 100) // max(1, population_size)
    )
    return F.xxhash64(key) <= hash_range - (1 << 63)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id`, `text` and `label`.

    `labels` must have `doc_id` and `label` columns. Rows with a null id, label or text are unusable for training
    and are dropped. Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    labelled = labels.select("doc_id", "label").dropna()
    prefilter = sample_prefilter(
        "doc_id",
        max_examples,
        labelled.agg(F.approx_count_distinct("doc_id")).first()[0],
    )
    deduped = (
        labelled.filter(prefilter).groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled = materialize(
        deduped.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled), "doc_id")
        .dropna()
    )
    examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return examples.repartition(get_parallelism(documents.sparkSession), "doc_id")


def sample_distinct_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts by content hash, returning `digest`, `text` and `label`.

    Texts are deduplicated before sampling, so each counts once and keeps its maximum label. Rows with a null id,
    label or text are dropped. Only the sampled texts are shuffled.
    """
    texts = documents.select("doc_id", "text").dropna()
    digest = F.unhex(F.sha2("text", 256))
    labelled = texts.select("doc_id", digest.alias("digest")).join(
        labels.select("doc_id", "label").dropna(), "doc_id"
    )
    deduped = materialize(
        labelled.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
    )
    eligible = deduped.filter(sample_prefilter("digest", max_examples, deduped.count()))
    sampled = materialize(
        eligible.orderBy(F.xxhash64("digest"), "digest").limit(max_examples)
    )
    examples = (
        texts.join(broadcast_if_small(sampled), "doc_id")
        .filter(digest == F.col("digest"))
        .drop("doc_id")
    )
    return examples.distinct().repartition(
        get_parallelism(documents.sparkSession), "digest"
    )
