import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobtide.llm.queries import Corpus, document_shards
from jobtide.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.llm.support import DOCUMENT_SCHEMA, make_documents_df, uses_python


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_jump_hash_matches_reference_implementation(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    rng = random.Random(1)
    shard_counts = (1, 2, 40, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    for key, *shards in df.select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    assignments = (
        spark.range(22_000)
        .select(shard_for_key("id", 10), shard_for_key("id", 11))
        .collect()
    )
    assert all(after in (before, 10) for before, after in assignments)
    assert all(
        1_800 < size < 2_200
        for size in Counter(after for _, after in assignments).values()
    )


def test_edge_case_rows_get_contiguous_slots_independent_of_partitioning(spark):
    rows = (
        [(i, "x" * i) for i in range(60)]
        + [(None, None), (None, ""), (7, "y" * 500_000)]
        + [(3, "same")] * 40
    )
    extra_columns = {name: F.lit("own") for name in ("lane", "count", "slot")}
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    results = [
        assign_shards(df.repartition(n), 3, tie_breakers=["text"], lanes=4).collect()
        for n in (1, 7)
    ]
    assert Counter(results[0]) == Counter(results[1])
    assert Counter((row.doc_id, row.text) for row in results[0]) == Counter(rows)
    assert {(row.lane, row["count"]) for row in results[0]} == {("own", "own")}
    assert_contiguous_slots(results[0])
    assert assign_shards(df.limit(0), 3).collect() == []


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)


def test_write_shards_preserves_slot_order(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, map(str, range(50))), 2)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted((tmp_path / "shards").glob("shard=*/part=*/*.parquet"))
    texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert texts == [row.text for row in sharded_df.orderBy("shard", "slot").collect()]


def test_assigns_sample_documents_to_shards(spark, sample_data):
    result_df = document_shards(spark, sample_data)
    rows = result_df.collect()
    documents = Corpus(spark, sample_data)["documents"].collect()
    expected = {
        row.doc_id: (len(row.text.encode()) + 16, zlib.crc32(row.text.encode()))
        for row in documents
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert not uses_python(result_df)
