"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from jobtide.llm.batches import pack_segments, unpack
from jobtide.llm.columns import hash_bucket
from jobtide.llm.components import connected_components, label_local_components
from jobtide.llm.examples import sample_prefilter
from jobtide.llm.shipping import broadcast_model
from jobtide.llm.staging import StagingArea, temporary_staging
from jobtide.llm.vectors import (
    as_matrix,
    validate_vectors,
    count_and_dimension,
    rescale_rows,
    hyperplane_hash,
    l2_normalize_rows,
)
from jobtide.runtime import broadcast_if_small, materialize, get_parallelism

BUCKET_KEYS = ["table", "code"]
BUCKET_ROWS = 256
MIN_BITS = 4
SKETCH_BITS = 256
# The Hamming distance between sketches of linked vectors may exceed its mean by this many standard deviations.
SKETCH_DEVIATIONS = 6
NO_CLUSTER = -1
MIN_CLUSTER_SAMPLES = 4
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Hashing:
    """LSH model: the hyperplanes for the hash tables and sketches, and the centroids of dense clusters.

    A cluster (the `crowd` column) contains all vectors within half the threshold angle of a centroid. By the
    triangle inequality, any two members meet the similarity threshold, so they need not be compared.
    """

    threshold: float
    tables: np.ndarray
    sketch_planes: np.ndarray
    centres: np.ndarray

    @classmethod
    def design(
        cls,
        count: int,
        sample: np.ndarray,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> "Hashing":
        """Build a model with enough bits to keep buckets small and enough tables to meet `miss_rate` at the threshold."""
        num_bits = max(MIN_BITS, math.ceil(math.log2(max(1, count) / BUCKET_ROWS)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
        num_tables = max(
            2, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        )
        randn = np.random.default_rng(seed).standard_normal
        dimension = sample.shape[1]
        centroids = _find_cluster_centroids(l2_normalize_rows(sample), threshold)
        return cls(
            threshold,
            randn((num_tables, num_bits, dimension)),
            randn((SKETCH_BITS, dimension)),
            centroids,
        )

    @property
    def max_differing_bits(self) -> float:
        mismatch_prob = math.acos(self.threshold) / math.pi
        return (
            SKETCH_BITS * mismatch_prob
            + SKETCH_DEVIATIONS
            * math.sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
            + 2
        )

    def crowds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the first cluster containing each unit vector, or `NO_CLUSTER`."""
        cluster_ids = np.full(len(unit_vectors), NO_CLUSTER)
        for i in reversed(range(len(self.centres))):
            cluster_ids[
                unit_vectors @ self.centres[i]
                >= math.cos(math.acos(self.threshold) / 2) + ROUNDING_TOLERANCE
            ] = i
        return cluster_ids


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    tile_rows: int = 1_024,
    crowd_sample: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Return `n_links`, `component_id` (smallest connected id) and `kept` (true for that id) for each `vec_id`.

    Two vectors are linked if they share a bucket in any hash table and their double-precision cosine similarity is
    at least `threshold`, so there are no false positives. The false negative rate is about `miss_rate` for pairs
    exactly at the threshold, regardless of table size, and far lower for more similar pairs.

    Buckets are prefiltered using compact sketches, so full embeddings are shuffled only for candidates. Large
    buckets are compared in tiles of about `tile_rows` rows per side, which emit counts and spanning edges instead
    of all pairs. Dense clusters of duplicates, with centroids estimated from `crowd_sample` sampled vectors, are
    counted without pairwise comparison. Sampling is only an optimisation: missed clusters are compared in tiles.

    Invalid vectors become singleton components and ids are deduplicated; see `validate_vectors`. Shorter vectors
    are zero-padded, other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1.")
    spark = embeddings.sparkSession
    with temporary_staging(spark, "vector-dedup") as staging:
        all_vectors = staging.store(validate_vectors(embeddings), "vectors")
        valid_vectors = all_vectors.dropna()
        count, dimension = count_and_dimension(valid_vectors)
        sample_pool = valid_vectors.filter(
            sample_prefilter("vec_id", crowd_sample, count)
        )
        sample = (
            sample_pool.orderBy(F.xxhash64("vec_id"))
            .limit(crowd_sample)
            .toArrow()["embedding"]
        )
        model = Hashing.design(
            count, as_matrix(sample, dimension), threshold, miss_rate, seed
        )
        model_broadcast = broadcast_model(spark, model)

        hashed = staging.store(_hash_vectors(valid_vectors, model_broadcast), "hashes")
        entries = hashed.select(
            "vec_id", "crowd", "sketch", F.posexplode("codes").alias(*BUCKET_KEYS)
        )
        candidates = staging.store(
            _filter_by_sketch_distance(
                _group_into_tiles(entries, tile_rows, staging), model_broadcast
            ),
            "likely",
        )
        candidate_vectors = staging.store(
            candidates.join(valid_vectors, "vec_id"), "candidates"
        )
        verified_links = _exact_links(
            _group_into_tiles(candidate_vectors, tile_rows, staging), model_broadcast
        )
        all_links = staging.store(
            verified_links.unionByName(_find_intra_cluster_links(hashed)), "links"
        )

        link_counts = all_links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        components = connected_components(
            all_links.select("vec_id", "root"), staging
        ).withColumnRenamed("node", "vec_id")
        component_id = F.coalesce("component", "vec_id")
        result = all_vectors.join(link_counts, "vec_id", "left").join(
            components, "vec_id", "left"
        )
        return materialize(
            result.select(
                "vec_id",
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _find_cluster_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the unit-length centroids of the sample's near-duplicate clusters, largest cluster first."""
    clusters = []
    unassigned = np.ones(len(unit_vectors), bool)
    for i, vector in enumerate(unit_vectors):
        if (
            unassigned[i]
            and (neighbours := unassigned & (unit_vectors @ vector >= threshold)).sum()
            >= MIN_CLUSTER_SAMPLES
        ):
            clusters.append(unit_vectors[neighbours])
            unassigned &= ~neighbours
    centroids = [
        cluster.mean(axis=0) for cluster in sorted(clusters, key=len, reverse=True)
    ]
    return l2_normalize_rows(np.reshape(centroids, (-1, unit_vectors.shape[1])))


def _hash_vectors(vectors: DataFrame, shared: Broadcast) -> DataFrame:
    """Compute each vector's cluster id (`crowd`), sign-bit `sketch` and per-table hash `codes`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        num_tables, _, dimension = model.tables.shape
        for batch in batches:
            matrix = rescale_rows(as_matrix(batch["embedding"], dimension))
            codes = np.column_stack(
                [hyperplane_hash(matrix, planes) for planes in model.tables]
            )
            sketches = np.packbits(matrix @ model.sketch_planes.T > 0)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "crowd": model.crowds(l2_normalize_rows(matrix)),
                    "sketch": pack_segments(
                        sketches, np.full(len(batch), SKETCH_BITS // 8)
                    ),
                    "codes": pa.FixedSizeListArray.from_arrays(
                        codes.ravel(), num_tables
                    ).cast(pa.list_(pa.int64())),
                }
            )

    return vectors.mapInArrow(
        hash_batches, "vec_id long, crowd long, sketch binary, codes array<long>"
    )


def _find_intra_cluster_links(hashed: DataFrame) -> DataFrame:
    """Count each member's links within its cluster. The sample size bounds the number of clusters to broadcast."""
    members = hashed.filter(F.col("crowd") != NO_CLUSTER)
    cluster_stats = members.groupBy("crowd").agg(
        (F.count("*") - 1).alias("links"), F.min("vec_id").alias("root")
    )
    return members.join(F.broadcast(cluster_stats), "crowd").select(
        "vec_id", "links", "root"
    )


def _group_into_tiles(
    entries: DataFrame, tile_rows: int, staging: StagingArea
) -> GroupedData:
    """Group entries into bounded tiles that cover each pair in a bucket exactly once, except same-cluster pairs.

    Each bucket is split into numbered cells, each holding entries from one cluster or unclustered entries. A tile
    pairs the cells `low` and `high`, and `cell` identifies which one an entry belongs to. Single-cell buckets, the
    common case, are omitted from the layout table.
    """
    bucket_window = Window.partitionBy(*BUCKET_KEYS)
    cell_counts = entries.groupBy(*BUCKET_KEYS, "crowd").agg(
        F.ceil(F.count("*") / tile_rows).alias("cells")
    )
    cell_offset = F.sum("cells").over(bucket_window.orderBy("crowd")) - F.col("cells")
    layout = cell_counts.withColumns(
        {"first": cell_offset, "all_cells": F.sum("cells").over(bucket_window)}
    )
    layout = broadcast_if_small(
        staging.store(layout.filter(F.col("all_cells") > 1), "layout")
    )

    joined = entries.join(layout, [*BUCKET_KEYS, "crowd"], "left").fillna(
        {"first": 0, "cells": 1, "all_cells": 1}
    )
    first_cell = F.col("first")
    num_cells = F.col("cells")
    total_cells = F.col("all_cells")
    skipped_cells = F.when(F.col("crowd") == NO_CLUSTER, 0).otherwise(num_cells)
    replicated = joined.filter(total_cells > skipped_cells).withColumn(
        "step", F.explode(F.sequence(skipped_cells, total_cells - 1))
    )
    cell = first_cell + hash_bucket(num_cells, "vec_id")
    paired_cell = (first_cell + F.col("step")) % total_cells
    tiled = replicated.select(
        *entries.columns,
        cell.alias("cell"),
        F.least(cell, paired_cell).alias("low"),
        F.greatest(cell, paired_cell).alias("high"),
    )
    spark = entries.sparkSession
    tile_keys = [*BUCKET_KEYS, "low", "high"]
    return tiled.repartition(get_parallelism(spark), *tile_keys).groupBy(*tile_keys)


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two cells and a mask of the pairs to compare."""
    cells = tile["cell"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(cells == low)
    right = np.flatnonzero(cells == high)
    return left, right, (left[:, None] < right) | (low != high)


def _filter_by_sketch_distance(tiles: GroupedData, shared: Broadcast) -> DataFrame:
    """Keep the bucket entries whose sketch is within the maximum Hamming distance of another entry's sketch."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = _split_tile(tile)
        sketches = unpack(tile["sketch"], np.uint64)[0].reshape(len(tile), -1)
        hamming_distances = np.zeros(pair_mask.shape, np.uint16)
        for word in sketches.T:
            hamming_distances += np.bitwise_count(word[left, None] ^ word[right])
        is_candidate = pair_mask & (
            hamming_distances <= shared.value.max_differing_bits
        )
        candidate_indices = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return tile.select(["vec_id", "crowd", *BUCKET_KEYS]).take(candidate_indices)

    return tiles.applyInArrow(
        filter_tile, "vec_id long, crowd long, table int, code long"
    ).distinct()


def _exact_links(tiles: GroupedData, shared: Broadcast) -> DataFrame:
    """Return each linked vector's link count (`links`) and local component `root` per tile, using exact cosine similarity.

    A pair is counted only in the first hash table where it collides, so counts can be summed across tiles.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        model, tile = shared.value, tile.sort_by("vec_id")
        left, right, is_linked = _split_tile(tile)
        matrix = rescale_rows(as_matrix(tile["embedding"], model.tables.shape[2]))
        norms = np.linalg.norm(matrix, axis=1)
        is_linked &= (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= model.threshold
        )
        for planes in model.tables[: tile["table"][0].as_py()]:
            if not is_linked.any():
                break
            codes = hyperplane_hash(matrix, planes)
            is_linked &= codes[left, None] != codes[right]
        endpoints = [
            side[indices] for side, indices in zip((left, right), np.nonzero(is_linked))
        ]
        ids = tile["vec_id"].to_numpy()
        link_counts = np.bincount(np.concatenate(endpoints), minlength=len(tile))
        roots = ids[label_local_components(len(tile), *endpoints)]
        return pa.table({"vec_id": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    return tiles.applyInArrow(verify_tile, "vec_id long, links long, root long")
