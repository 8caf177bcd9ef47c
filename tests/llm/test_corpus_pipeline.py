"""Test the pipeline stages on the sample corpus with injected synthetic documents."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobtide.llm.packing import assemble_sequences
from jobtide.llm.queries import DOMAIN_WEIGHTS, Corpus, packing_plan
from jobtide.llm.staging import StagingArea
from jobtide.llm.tokenization import ID_BYTES
from tests.llm.support import DOCUMENT_SCHEMA

TOXIC, FOREIGN, NULL, EMPTY, COPY, NEAR_COPY, LONG = range(10**6, 10**6 + 7)
CONFLICTING_COLUMNS = (
    "score",
    "language",
    "component_id",
    "digest",
    "row",
    "copies",
    "rate",
    "length",
    "sequence_id",
)


@pytest.fixture(scope="module")
def clean_ids(spark, sample_data) -> set[int]:
    return {
        row.doc_id
        for row in Corpus(spark, sample_data)["labels"]
        .filter("quality = 1 AND toxic = 0")
        .collect()
    }


@pytest.fixture(scope="module")
def stages(spark, sample_data, clean_ids) -> dict:
    """Return the input and each stage's output, keyed by stage name."""
    documents = Corpus(spark, sample_data)["documents"]
    clean_docs = documents.filter(
        F.col("doc_id").isin(clean_ids)
        & (F.col("lang") == "en")
        & (F.length("text") > 2_000)
    )
    text = clean_docs.orderBy("doc_id").first().text
    long_text = " ".join(reversed(text.split())) * 300
    synthetic_docs = [
        (TOXIC, f"{long_text} you worthless idiot"),
        (FOREIGN, "Это предложение написано на другом языке."),
        (NULL, None),
        (EMPTY, ""),
        (COPY, text),
        (NEAR_COPY, f"{text} and the"),
        (LONG, long_text),
        (LONG, long_text),
        (None, text),
    ]
    docs = documents.unionByName(
        spark.createDataFrame(synthetic_docs, DOCUMENT_SCHEMA), allowMissingColumns=True
    )
    docs = docs.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})
    results = {"input": docs}
    staging = StagingArea(spark, "test")
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = staging.store(stage(spark, docs, sample_data), name)
    return results


def count_doc_ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_columns(stages):
    *stage_dfs, _ = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in stage_dfs)
    assert stage_dfs[-1].select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("own",) * len(CONFLICTING_COLUMNS)
    ]


def test_filters_drop_injected_documents_and_keep_clean_ones(stages, clean_ids):
    toxic_ids = count_doc_ids(stages["input"]) - count_doc_ids(stages["toxicity"])
    assert {doc_id for doc_id in toxic_ids if doc_id >= TOXIC} == {TOXIC}
    assert len(clean_ids & set(toxic_ids)) <= 0.01 * len(clean_ids)
    assert set(
        count_doc_ids(stages["toxicity"]) - count_doc_ids(stages["language_id"])
    ) == {FOREIGN, NULL, EMPTY}


def test_deduplication_keeps_one_row_per_group(stages):
    id_counts = count_doc_ids(stages["near_duplicates"])
    assert set(id_counts.values()) == {1} and {
        doc_id for doc_id in id_counts if doc_id >= TOXIC
    } == {LONG}
    assert stages["near_duplicates"].select("text").distinct().count() == len(id_counts)


def test_mixing_samples_without_replacement_and_favours_rare_languages(stages):
    before, after = (
        dict(stages[name].groupBy("lang").count().collect())
        for name in ("near_duplicates", "mixing")
    )
    assert count_doc_ids(stages["mixing"]) < count_doc_ids(stages["near_duplicates"])
    assert all(
        after[name] / before[name] > after["en"] / before["en"]
        for name in list(DOMAIN_WEIGHTS)[1:4]
    )


def test_every_sampled_document_is_packed(stages):
    assert count_doc_ids(stages["packing"].filter("piece = 0")) == count_doc_ids(
        stages["mixing"]
    )


def test_sequence_tokens_match_packing_plan(stages):
    sequences = dict(
        assemble_sequences(stages["packing"]).select("sequence_id", "ids").collect()
    )
    plan = packing_plan(stages["mixing"]).collect()
    assert (
        sum(map(len, sequences.values()))
        == ID_BYTES * sum(piece.length for piece in plan)
        > 0
    )
    for piece in plan:
        token_ids = sequences[piece.sequence_id][
            ID_BYTES * piece.offset : ID_BYTES * (piece.offset + piece.length)
        ]
        assert zlib.crc32(token_ids) == piece.ids_crc32


def test_empty_corpus_returns_no_rows(spark, sample_data, tmp_path):
    for name in ("documents", "labels"):
        Corpus(spark, sample_data)[name].limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
