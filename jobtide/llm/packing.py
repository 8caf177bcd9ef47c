"""Best-fit decreasing packing of document pieces into training sequences (Ding et al., 2024)."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.llm.columns import hash_bucket, unique_column_name
from jobtide.llm.staging import StagingArea

SEQUENCES_PER_GROUP = 1 << 32


class BestFitPacker:
    """Packs items into fixed-capacity bins, using a segment tree to find the best fit in O(log capacity).

    Leaf r holds r if some bin has exactly r free space, and 0 otherwise. Each internal node holds the maximum of
    its children, so the search descends left whenever the left child has enough space for the item.
    """

    def __init__(self, capacity: int):
        self.capacity, self.bins = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the offset in it."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must hold 1 to {self.capacity} tokens, not {length}"
            )
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self.capacity, self.bins
            self.bins += 1
        if free_space > length:
            self._with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._with_room[free_space] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = 100_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing each sequence contiguously from 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length is an error. Other
    columns are passed through, except that existing `sequence_id` and `offset` columns are replaced.

    Pieces are hashed into groups of about `pieces_per_group`, so each group has the corpus's length distribution.
    Spark sorts each group by descending length, and a task streams it through `BestFitPacker`, holding only the
    open bins in memory. Grouping costs about one partly filled sequence per group. Ties are broken by `doc_id`
    and `piece`, so the result is deterministic. Duplicate rows and null ids are all packed, and are spread across
    the groups. Empty input yields an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "serial")
    group_col = unique_column_name(pieces, "group")
    with_row_ids = pieces.withColumn(
        row_id_col, F.array(F.spark_partition_id(), F.monotonically_increasing_id())
    )
    staged = StagingArea(pieces.sparkSession, "packing").store(with_row_ids, "pieces")
    num_groups = max(1, math.ceil(staged.count() / pieces_per_group))
    salt = F.row_number().over(
        Window.partitionBy(F.col(row_id_col)[0], "doc_id", "piece").orderBy(row_id_col)
    )
    grouped = staged.withColumn(
        group_col, hash_bucket(num_groups, "doc_id", "piece", salt)
    ).drop(row_id_col)
    ordered = grouped.repartition(num_groups, group_col).sortWithinPartitions(
        group_col, F.desc("length"), "doc_id", "piece"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group_id, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (group_id, length) in enumerate(
                zip(batch[group_col].to_pylist(), batch["length"].to_pylist())
            ):
                if group_id != current_group_id:
                    current_group_id = group_id
                    packer = BestFitPacker(capacity)
                bin_id, offset = packer.place(length or 0)
                assignments[:, row] = group_id * SEQUENCES_PER_GROUP + bin_id, offset
            passthrough = batch.drop_columns(group_col)
            yield passthrough.append_column(
                "sequence_id", pa.array(assignments[0])
            ).append_column("offset", pa.array(assignments[1]))

    schema = (
        StructType(ordered.drop(group_col).schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return ordered.mapInArrow(pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces, which must still have their `ids` column, into one row per sequence.

    Returns `sequence_id`, `length`, the concatenated `ids`, and the pieces' `doc_ids` and `offsets` in order,
    which a trainer uses to mask cross-document attention.
    """
    parts = F.col("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            ),
        )
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )
