"""Approximate maximum inner product search using LSH forests (Bawa, Condie and Ganesan, 2005)."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.batches import concat_ranges
from jobtide.llm.columns import hash_bucket
from jobtide.llm.vectors import (
    as_matrix,
    validate_vectors,
    count_and_dimension,
    hyperplane_hash,
    l2_normalize_rows,
)
from jobtide.runtime import materialize, get_parallelism

HASH_BITS = 32
QUERIES_PER_DESCENT = 512
NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's vectors and the query vectors, and returns the candidate row indices for each query.
CandidateSource = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


@dataclass(frozen=True)
class ForestSettings:
    """Indexing and search settings.

    Each task indexes about `shard_rows` vectors in `trees` trees and searches them for about `block_queries` queries.
    It first answers at most `trial_queries` of those by brute force, then widens the search until the forest
    reaches `target_recall` on that sample.
    """

    trees: int = 96
    target_recall: float = 0.96
    trial_queries: int = 64
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


class PrefixForest:
    """An LSH forest that stores each tree as a sorted array of row hashes, so a prefix maps to a contiguous range.

    An extra coordinate gives all rows the same norm, so a larger inner product means a smaller angle and
    hence a longer common prefix of sign hashes (Neyshabur and Srebro, 2015). All trees share one array, with
    each hash prefixed by its tree index.
    """

    def __init__(self, vectors: np.ndarray, num_trees: int, seed: int):
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        self.size = len(vectors)
        self.planes = np.random.default_rng(seed).standard_normal(
            (num_trees, HASH_BITS, vectors.shape[1] + 1)
        )
        hashes = self._strings(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )
        order = np.argsort(hashes, axis=1)
        self.strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self.rows = order.ravel()

    def candidates(
        self, queries: np.ndarray, rows_per_tree: int
    ) -> Iterator[np.ndarray]:
        """Yield the rows sharing each query's prefix at the deepest level where trees average `rows_per_tree` rows."""
        for offset in range(0, len(queries), QUERIES_PER_DESCENT):
            query_batch = l2_normalize_rows(
                queries[offset : offset + QUERIES_PER_DESCENT]
            )
            hashes = self._strings(
                np.column_stack([query_batch, np.zeros(len(query_batch))])
            )
            starts, stops = self._ascend(hashes, self._descend(hashes), rows_per_tree)
            for start, stop in zip(starts.T, stops.T):
                is_candidate = np.zeros(self.size, bool)
                is_candidate[self.rows[concat_ranges(start, stop - start)]] = True
                yield np.flatnonzero(is_candidate)

    def breadth_for(
        self,
        queries: np.ndarray,
        exact_scores: np.ndarray,
        k: int,
        target_recall: float,
    ) -> int:
        """Find a `rows_per_tree` whose candidates reach `target_recall` of the queries' top `k` by `exact_scores`."""
        rows_per_tree = k = min(k, self.size)
        top_k_masks = exact_scores >= np.partition(exact_scores, -k, axis=1)[:, [-k]]
        while rows_per_tree < self.size:
            hit_counts = [
                min(k, mask[rows].sum())
                for mask, rows in zip(
                    top_k_masks, self.candidates(queries, rows_per_tree)
                )
            ]
            if np.mean(hit_counts) >= target_recall * k:
                break
            rows_per_tree = math.ceil(1.5 * rows_per_tree)
        return rows_per_tree

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                tree << HASH_BITS | hyperplane_hash(vectors, planes)
                for tree, planes in enumerate(self.planes)
            ]
        )

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's longest prefix match length in its tree. Only the two adjacent entries need checking."""
        insert_positions = np.searchsorted(self.strings, hashes)
        left_xor, right_xor = (
            self.strings.take(positions, mode="clip") ^ hashes
            for positions in (insert_positions - 1, insert_positions)
        )
        return HASH_BITS - np.frexp(np.minimum(left_xor, right_xor))[1]

    def _ascend(
        self, hashes: np.ndarray, depths: np.ndarray, rows_per_tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shorten the prefix in all trees in lockstep, each from its own depth, until a query has enough candidates.

        Each tree's count is capped at twice `rows_per_tree`, so many duplicates in one tree cannot end the search early.
        """
        starts, stops = np.zeros((2, *hashes.shape), np.int64)
        needs_candidates = np.ones(hashes.shape[1], bool)
        for depth in range(depths.max(), -1, -1):
            is_active = (depths >= depth) & needs_candidates
            suffix_bits = HASH_BITS - depth
            prefixes = hashes[is_active] >> suffix_bits
            starts[is_active] = np.searchsorted(self.strings, prefixes << suffix_bits)
            stops[is_active] = np.searchsorted(
                self.strings, (prefixes + 1) << suffix_bits
            )
            needs_candidates = (
                np.minimum(stops - starts, 2 * rows_per_tree).mean(axis=0)
                < rows_per_tree
            )
            if not needs_candidates.any():
                break
        return starts, stops


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product: `query_id`, `rank`, `vec_id` and `score`.

    Both tables must have `vec_id` and `embedding`. A row with the query's own id is excluded. Every row is
    indexed in its shard's forest, and every query block is searched against every shard. Rows are sharded by a
    hash of the id, so duplicate vectors are spread across all shards. Scores are exact, in double precision, and
    ties go to the smaller id. If there are at most `k` other rows, all are returned.

    Vectors without a direction are dropped and ids are deduplicated; see `validate_vectors`. Shorter vectors are
    zero-padded, other columns are ignored, and the result is empty if either table is empty.
    """

    def get_forest_candidates(
        vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        forest = PrefixForest(vectors, settings.trees, settings.seed)
        query_sample = query_vectors[
            :: math.ceil(len(query_vectors) / settings.trial_queries)
        ]
        return forest.candidates(
            query_vectors,
            forest.breadth_for(
                query_sample, query_sample @ vectors.T, k + 1, settings.target_recall
            ),
        )

    return _search_top_k(embeddings, queries, k, settings, get_forest_candidates)


def measure_recall(
    neighbours: DataFrame, embeddings: DataFrame, queries: DataFrame, k: int
) -> float:
    """Return the recall@k of `neighbours` against a brute-force search, or 1 if there are no true neighbours.

    This scores every row for every query, so pass a sample of the queries.
    """
    ground_truth = _search_top_k(
        embeddings,
        queries,
        k,
        ForestSettings(),
        lambda vectors, query_vectors: [np.arange(len(vectors))] * len(query_vectors),
    )
    hits = ground_truth.join(
        neighbours.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _search_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
    candidate_source: CandidateSource,
) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    valid_rows, valid_queries = (
        materialize(validate_vectors(df).dropna()) for df in (embeddings, queries)
    )
    (row_count, row_dimension), (query_count, query_dimension) = map(
        count_and_dimension, (valid_rows, valid_queries)
    )
    dimension = max(row_dimension, query_dimension)
    bucket_counts = {
        "shard": max(1, math.ceil(row_count / settings.shard_rows)),
        "block": max(1, math.ceil(query_count / settings.block_queries)),
    }

    def assign_tiles(
        vectors: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        replica_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(bucket_counts[replica_col] - 1))
        )
        return vectors.withColumn(
            bucket_col, hash_bucket(bucket_counts[bucket_col], "vec_id")
        ).withColumn(replica_col, replica_ids)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return NEIGHBOURS_SCHEMA.empty_table()
        return _top_k_per_query(
            shard.sort_by("vec_id"),
            block.sort_by("vec_id"),
            dimension,
            k,
            candidate_source,
        )

    num_partitions = max(
        get_parallelism(embeddings.sparkSession), *bucket_counts.values()
    )
    tiled_inputs = assign_tiles(valid_rows, "shard", "block"), assign_tiles(
        valid_queries, "block", "shard"
    )
    shards, blocks = (
        df.repartition(num_partitions, *bucket_counts).groupBy(*bucket_counts)
        for df in tiled_inputs
    )
    tile_results = shards.cogroup(blocks).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _top_k_per_query(
    shard: pa.Table,
    block: pa.Table,
    dimension: int,
    k: int,
    candidate_source: CandidateSource,
) -> pa.Table:
    """Return each query's top `k` candidates. Row-wise scoring, unlike a matrix product, rounds equal vectors equally."""
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"], dimension)
    query_vectors = as_matrix(block["embedding"], dimension)
    results = []
    for query_id, query_vector, rows in zip(
        query_ids, query_vectors, candidate_source(vectors, query_vectors)
    ):
        rows = rows[ids[rows] != query_id]
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query_vector)
        top_k_with_ties = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(rows) > k else -np.inf)
        )
        top_k = top_k_with_ties[np.argsort(-scores[top_k_with_ties], kind="stable")[:k]]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=NEIGHBOURS_SCHEMA
    )
