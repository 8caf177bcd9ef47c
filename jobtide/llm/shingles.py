"""Word shingle sets and a prefix filter for finding near-duplicate candidates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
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
from jobtide.llm.words import split_words

# Odd 64-bit multiplier for the polynomial hash that combines word hashes into a shingle hash.
SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A sketch extends the minimum prefix by this fraction of the set size.
SKETCH_MARGIN = 0.2
SKETCH_SLICE_BYTES = 4 << 20
SHINGLES_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle width (`words`) and minimum Jaccard similarity (`percent`) for two texts to count as similar."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be from 1 to 100."
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with any similar set, which is also the minimum size of such a set."""
        return -(-sizes * self.percent // 100)

    def margin(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many shingles shared with a similar set are guaranteed to be in each set's own sketch."""
        return np.minimum(
            self.least_overlap(sizes), np.ceil(sizes * SKETCH_MARGIN).astype(np.int64)
        )


@dataclass(frozen=True)
class ShingleSets:
    """64-bit shingle hashes for a batch of texts, deduplicated and sorted per text, in one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingle sets from `texts` after ASCII lowercasing.

        A text with fewer than `width` words produces one shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        bounds = lengths_to_offsets(words.lengths + width)
        padded = np.zeros(bounds[-1] + width, np.uint64)
        padded[concat_ranges(bounds[:-1], words.lengths)] = word_hashes[words.codes]
        window_hashes = np.zeros(bounds[-1], np.uint64)
        for position in range(width):
            window_hashes *= SHINGLE_HASH_MULTIPLIER
            window_hashes += padded[position : position + len(window_hashes)]

        counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
        hashes = window_hashes[concat_ranges(bounds[:-1], counts)].view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets]))

    def digests(self) -> pa.Array:
        """Return a 128-bit digest identifying each set."""
        spans = pairwise(lengths_to_offsets(self.sizes).tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.hashes[start:stop]) for start, stop in spans],
            pa.binary(),
        )


def shingle_set_digest(text: Column | str, similarity: SimilaritySettings) -> Column:
    """Return the digest of each text's shingle set."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        set_batches = (
            ShingleSets.of(texts[span], similarity.words)
            for span in slice_by_bytes(texts)
        )
        return pa.concat_arrays([sets.digests() for sets in set_batches])

    return digest(text)


def build_shingle_sets(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each document's `doc_id`, shingle set `digest` and `shingles` in ascending hash order."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = ShingleSets.of(batch["text"], similarity.words)
            shingles = pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(sets.sizes), pa.int32()), sets.hashes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": sets.digests(),
                    "shingles": shingles,
                }
            )

    return documents.select("doc_id", "text").mapInArrow(
        compute_shingles, "doc_id long, digest binary, shingles array<long>"
    )


def build_sketches(documents: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each `doc_id` with its shingle set's `size`, `digest` and `sketch` (an extended prefix in hash order).

    Extending the minimum prefix by m guarantees that it contains m more of the shingles shared with any similar set
    (Wang, Li and Feng, 2012). `required` is the number of shingles guaranteed to appear in both sketches.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = ShingleSets.of(batch["text"], similarity.words)
            min_overlap = similarity.least_overlap(sets.sizes)
            lengths = sets.sizes - min_overlap + similarity.margin(sets.sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.sizes,
                    "digest": sets.digests(),
                    "required": similarity.margin(min_overlap),
                    "sketch": pack_segments(
                        sets.hashes[
                            concat_ranges(lengths_to_offsets(sets.sizes)[:-1], lengths)
                        ],
                        lengths,
                    ),
                }
            )

    schema = "doc_id long, size long, digest binary, required long, sketch binary"
    return documents.select("doc_id", "text").mapInArrow(compute_sketches, schema)


def prefilter_by_sketch(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep rows of `sets` whose sketch, matched on `digest`, shares at least `required` shingles with other sketches.

    The filter has no false negatives and prunes most dissimilar sets. Shingles are shuffled in packed arrays at a
    few bytes each. A shingle repeated within a batch is counted map-side and emitted once, so frequent shingles do
    not skew the buckets. Truncated hash collisions and duplicates across batches can only overestimate a count.
    """
    num_buckets = max(
        1,
        math.ceil((sketches.agg(F.sum("size")).first()[0] or 0) / SHINGLES_PER_BUCKET),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "sketch", SKETCH_SLICE_BYTES):
            yield from _build_postings(batch, num_buckets).to_batches()

    def count_shared(postings: pa.Table) -> pa.Table:
        return _count_shared_shingles(postings, num_buckets)

    keyed_sketches = sketches.filter(F.col("size") > 0).select(
        F.xxhash64("digest").alias("owner"), "sketch"
    )
    bucketed_postings = keyed_sketches.mapInArrow(
        emit_postings,
        "bucket long, tags binary, owners binary, credited binary, amounts binary",
    )
    partial_counts = bucketed_postings.groupBy("bucket").applyInArrow(
        count_shared, "bucket long, credited binary, amounts binary"
    )
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_counts, "owner long, shared long"
    )
    join_condition = (F.xxhash64("digest") == F.col("owner")) & (
        F.col("shared") >= F.col("required")
    )
    return sets.join(shared_counts, join_condition, "left_semi")


def _build_postings(batch: pa.RecordBatch, num_buckets: int) -> pa.Table:
    """Build one posting per distinct shingle in the batch, plus per-set partial counts of repeated shingles.

    A posting pairs a truncated shingle hash (`tags`) with the id of one set that contains it (`owners`).
    """
    unique_set_ids, rows = np.unique(batch["owner"].to_numpy(), return_index=True)
    hashes, lengths = unpack(batch["sketch"].take(rows), np.uint64)
    set_ids = unique_set_ids[lengths_to_segment_ids(lengths)]
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    should_emit, is_repeated = np.zeros((2, len(hashes)), bool)
    should_emit[order], is_repeated[order] = is_first, ~(
        is_first & np.append(is_first[1:], True)
    )

    tags, bucket_ids = np.divmod(hashes[should_emit], num_buckets)
    matched_ids, counts = np.unique(set_ids[is_repeated], return_counts=True)
    packed_tables = [
        _pack_by_bucket(
            bucket_ids, tags=tags.astype(np.uint32), owners=set_ids[should_emit]
        ),
        _pack_by_bucket(
            matched_ids % num_buckets, credited=matched_ids, amounts=counts
        ),
    ]
    return pa.concat_tables(packed_tables, promote_options="default")


def _count_shared_shingles(postings: pa.Table, num_buckets: int) -> pa.Table:
    """Count the shingles each set shares with other sets in one bucket, and forward the bucket's map-side counts."""
    tags = unpack(postings["tags"].drop_null(), np.uint32)[0]
    set_ids = _numbers(postings, "owners")
    order = np.argsort(tags)
    set_ids = set_ids[order]
    starts = np.flatnonzero(run_start_mask(tags[order]))
    is_shared = np.minimum.reduceat(set_ids, starts) != np.maximum.reduceat(
        set_ids, starts
    )
    matched_ids, counts = np.unique(
        set_ids[np.repeat(is_shared, np.diff(starts, append=len(set_ids)))],
        return_counts=True,
    )
    partial_counts = _pack_by_bucket(
        matched_ids % num_buckets, credited=matched_ids, amounts=counts
    )
    return pa.concat_tables(
        [
            partial_counts,
            postings.select(partial_counts.column_names)
            .drop_null()
            .cast(partial_counts.schema),
        ]
    )


def _sum_shared_counts(credits: pa.Table) -> pa.Table:
    set_ids, inverse = np.unique(_numbers(credits, "credited"), return_inverse=True)
    return pa.table(
        {
            "owner": set_ids,
            "shared": np.bincount(inverse, _numbers(credits, "amounts")).astype(
                np.int64
            ),
        }
    )


def _pack_by_bucket(bucket_ids: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """Group `arrays` by `bucket_ids`, returning one row per `bucket` with one packed binary value per array."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    sizes = np.diff(starts, append=len(bucket_ids))
    packed = {
        name: pack_segments(values[order], sizes) for name, values in arrays.items()
    }
    return pa.table({"bucket": bucket_ids[order[starts]].astype(np.int64)} | packed)


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return unpack(table[column].drop_null(), np.int64)[0]
