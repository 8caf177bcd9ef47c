import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import vector_dedup
from jobtide.llm.vector_dedup import near_duplicate_vectors
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    make_embeddings_df,
    reference_connected_components,
)


def brute_force_dedup(matrix: np.ndarray) -> list[tuple]:
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def generate_clustered_vectors(seed: int) -> np.ndarray:
    """Generate random vectors, exact duplicates, tight and loose clusters, and an arc with dissimilar endpoints."""
    rng = np.random.default_rng(seed)
    cluster_specs = [(40, 0.0), (150, 0.1), (120, 0.22), (60, 0.35), *[(2, 0.33)] * 40]
    clusters = [
        rng.normal(size=32) + stddev * rng.normal(size=(size, 32))
        for size, stddev in cluster_specs
    ]
    angles = np.arange(0, 3, 0.4)[:, None]
    arc = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    matrix = rng.permutation(np.vstack([rng.normal(size=(300, 32)), *clusters, arc]))
    return (matrix * 2.0 ** rng.integers(-3, 4, (len(matrix), 1))).astype(np.float32)


@pytest.mark.parametrize(
    "options",
    [{}, {"tile_rows": 32, "crowd_sample": 60}, {"tile_rows": 64, "crowd_sample": 0}],
)
def test_links_and_components_match_brute_force(spark, options):
    matrix = generate_clustered_vectors(5)
    assert sorted(
        near_duplicate_vectors(make_embeddings_df(spark, matrix), **options).collect()
    ) == brute_force_dedup(matrix)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    compared_row_counts = []
    original_exact_links = vector_dedup._exact_links

    def spy_exact_links(tiles, hashing):
        compared_row_counts.append(sum(row["count"] for row in tiles.count().collect()))
        return original_exact_links(tiles, hashing)

    monkeypatch.setattr(vector_dedup, "_exact_links", spy_exact_links)
    matrix = rng.normal(size=32) + 0.05 * rng.normal(size=(3_000, 32))
    rows = near_duplicate_vectors(make_embeddings_df(spark, matrix)).collect()
    assert {(row.n_links, row.component_id) for row in rows} == {(2_999, 0)}
    assert compared_row_counts == [0]


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    rows = [
        (1, [1.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    rows += [
        (4, [9.0, -3.0, -3.0, -1.001]),
        (1, None),
        *enumerate(INVALID_VECTORS * 2, 10),
    ]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {"kept": F.lit("own"), "code": F.lit(0)}
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (3, 4, *range(10, 10 + 2 * len(INVALID_VECTORS)))
    ]
    assert sorted(near_duplicate_vectors(df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]


def test_empty_input_returns_empty_result_with_schema(spark):
    result_df = near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA))
    assert result_df.collect() == []
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
