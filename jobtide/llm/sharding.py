"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.columns import hash_bucket, unique_column_name

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times. With 2^31 shards, the chance that it needs more than this is below 1e-50.
MAX_JUMPS = 128
LOW_32_BITS_MASK = (1 << 32) - 1


def jump_hash(key: Column, shards: int) -> Column:
    """The shard below `shards` of a 64-bit key. One more shard takes 1 / (shards + 1) of the keys; no other moves."""
    if not 0 < shards < 1 << 31:
        raise ValueError(f"shards must be between 1 and 2^31 - 1, not {shards}")

    def state(high: Column, low: Column, shard: Column, following: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            following.alias("following"),
        )

    def jump(now: Column, _: Column) -> Column:
        high, low = _next_lcg_state(now["high"], now["low"])
        following = F.floor(
            (now["following"] + 1)
            * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            now["following"] < shards, state(high, low, now["following"], following)
        ).otherwise(now)

    key = key.cast("long")
    zero = F.lit(0).cast("long")
    start = state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(LOW_32_BITS_MASK), zero, zero
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, jump
    )["shard"].cast("int")


def shard_for_key(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type. Null is a key like any other."""
    return jump_hash(F.xxhash64(key), shards)


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    lanes: int = 1024,
) -> DataFrame:
    """Every row with its `shard`, which only `key` and `shards` decide, and its `slot` there, gapless from 0.

    No task numbers a whole shard. Its rows are hashed into `lanes` by the key and the `tie_breakers`, each lane is
    numbered by itself, and the sizes of the lanes before it are added. So slots are a repeatable shuffle of the
    shard, and a key that holds many rows is spread by the tie-breakers.

    Null keys share a shard. Repeated rows each get a slot, and rows equal in key and tie-breakers take
    neighbouring slots in any order. Columns named `shard` or `slot` are replaced. No rows give no rows.
    """
    lane, first, order = (
        unique_column_name(rows, name) for name in ("lane", "first_slot", "order")
    )
    identity = F.struct(
        *(
            F.col(name).alias(f"field_{i}")
            for i, name in enumerate([key, *tie_breakers])
        )
    )
    placed = rows.withColumns(
        {
            "shard": shard_for_key(key, shards),
            lane: hash_bucket(lanes, F.lit("lane"), identity),
            order: identity,
        }
    )
    earlier_lanes = (
        Window.partitionBy("shard")
        .orderBy(lane)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = placed.groupBy("shard", lane).count()
    starts = sizes.select(
        "shard",
        lane,
        F.coalesce(F.sum("count").over(earlier_lanes), F.lit(0)).alias(first),
    )
    place = F.row_number().over(Window.partitionBy("shard", lane).orderBy(order)) - 1
    return (
        placed.join(starts, ["shard", lane])
        .withColumn("slot", F.col(first) + place)
        .drop(lane, first, order)
    )


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new folder, as one file in slot order per `shard=<n>/part=<m>`.

    A column named `part` is replaced.
    """
    parts = placed.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """`state * MULTIPLIER + 1` modulo 2^64, on unsigned 32-bit halves.

    The multiplier's low half is taken as signed, so that no product overflows a long, which ANSI mode forbids.
    """
    multiplier_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    lowest = low * multiplier_low + 1
    crossed = (low * multiplier_high).bitwiseAND(LOW_32_BITS_MASK) + (
        high * multiplier_low
    ).bitwiseAND(LOW_32_BITS_MASK)
    return (F.shiftright(lowest, 32) + crossed).bitwiseAND(
        LOW_32_BITS_MASK
    ), lowest.bitwiseAND(LOW_32_BITS_MASK)
