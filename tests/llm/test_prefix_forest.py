from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm.prefix_forest import (
    ForestSettings,
    PrefixForest,
    measure_recall,
    find_nearest_neighbours,
)
from jobtide.llm.queries import Corpus, embedding_neighbours
from tests.llm.support import EMBEDDING_SCHEMA, INVALID_VECTORS, make_embeddings_df


def compute_recall(
    rows: list, vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> float:
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == query_ids
    for query_id, top_k in neighbours_by_query.items():
        scores = {
            vec_id: vector @ vectors[query_id]
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], abs=1e-11
        )
        hits += len(
            {row.vec_id for row in top_k} & set(sorted(scores, key=scores.get)[-k:])
        )
    return hits / (k * len(query_ids))


def test_recall_across_shards_and_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(7)
    matrix = (
        (rng.normal(size=(4_000, 24)) * rng.lognormal(0, 0.5, (4_000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = make_embeddings_df(spark, matrix)
    queries_df = embeddings_df.filter(F.col("vec_id") % 40 == 0)
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        queries_df,
        10,
        ForestSettings(24, shard_rows=1_500, block_queries=60),
    ).cache()
    recall = compute_recall(
        neighbours_df.collect(), dict(enumerate(matrix)), list(range(0, 4_000, 40)), 10
    )
    assert recall >= 0.9
    assert measure_recall(
        neighbours_df, embeddings_df, queries_df, 10
    ) == pytest.approx(recall)
    neighbours_df.unpersist()


def test_clustered_vectors_reach_target_recall_with_few_candidates():
    rng = np.random.default_rng(8)
    matrix = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + 0.2 * rng.normal(
        size=(5_000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = PrefixForest(matrix, 16, 0)
    queries = matrix[::100]
    scores = queries @ matrix.T
    candidates = list(
        forest.candidates(queries, forest.breadth_for(queries, scores, 10, 0.96))
    )
    assert (
        np.mean(
            [
                np.isin(np.argsort(row)[-10:], indices).mean()
                for row, indices in zip(scores, candidates)
            ]
        )
        >= 0.96
    )
    assert np.mean([len(indices) for indices in candidates]) < 0.03 * len(matrix)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, np.tile(np.random.default_rng(9).normal(size=67), (301, 1))
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 2"),
        4,
        ForestSettings(shard_rows=100),
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-2.0, 5.0]),
        (None, [9.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {"score": F.lit("own"), "shard": F.lit(0)}
    )
    queries_df = df.filter("vec_id = 1 OR vec_id >= 10")
    neighbours_df = find_nearest_neighbours(df, queries_df, 20)
    assert sorted(neighbours_df.collect()) == [(1, 1, 2, 3.0), (1, 2, 3, -2.0)]
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert find_nearest_neighbours(queries_df, queries_df, 20).collect() == []
    assert find_nearest_neighbours(df.limit(0), queries_df, 20).collect() == []
    assert find_nearest_neighbours(df, queries_df.limit(0), 20).collect() == []


def test_recall_on_sample_data(spark, sample_data):
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in Corpus(spark, sample_data)["embeddings"].collect()
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_data).collect(), vectors, query_ids, 20
        )
        >= 0.9
    )
