import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtide.llm.packing import (
    SEQUENCES_PER_GROUP,
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
)
from jobtide.llm.queries import Corpus, packed_documents
from jobtide.llm.tokenization import LETTERS, TextEncoder, tokenize_into_pieces
from tests.llm.support import DOCUMENT_SCHEMA, generate_text

PIECE_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_STRINGS = [
    *"aJÉßΣİ'1s. \n\0\u0301\u030c\N{NO-BREAK SPACE}",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    encoder = TextEncoder(tokenizer_file(request.param).read_text("utf-8"))
    assert encoder.by_word == request.param.startswith("word")
    return encoder


def validate_and_count_sequences(rows, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_packer_matches_linear_scan(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    bin_loads = Counter()
    for length in lengths:
        bin_id, offset = packer.place(length)
        feasible_loads = [
            load for load in bin_loads.values() if load + length <= capacity
        ]
        assert offset == bin_loads[bin_id] == max(feasible_loads, default=0)
        bin_loads[bin_id] += length


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError):
        BestFitPacker(10).place(length)


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.text(LETTERS + " .'<")
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
    )
)
def test_cached_encoding_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng = random.Random(20)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(40)) for _ in range(80)),
    ]
    df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).withColumns(
        {"ids": F.lit(1), "length": F.lit(2)}
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(df, tokenizer_file(), 64, 1), 64, pieces_per_group=300
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect())
    restored = defaultdict(list)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert row.start == 64 * row.piece == len(restored[row.doc_id])
        restored[row.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in enumerate(texts)}
    assert [row.length for row in rows[:5]] == [1, 1, 64, 64, 1]
    assert validate_and_count_sequences(rows, 64) == len(sequences)


def test_duplicate_rows_and_null_ids_do_not_skew_groups(spark):
    extra_columns = {name: F.lit("own") for name in ("group", "split", "offset")}
    pieces_df = spark.createDataFrame([(None, 0, 5)] * 2_000, PIECE_SCHEMA).withColumns(
        extra_columns
    )
    rows = pack_pieces(pieces_df, 10, pieces_per_group=400).collect()
    assert len(rows) == 2_000 and {(row.group, row.split) for row in rows} == {
        ("own", "own")
    }
    assert (
        max(Counter(row.sequence_id // SEQUENCES_PER_GROUP for row in rows).values())
        < 600
    )
    assert validate_and_count_sequences(rows, 10) <= 1_000 + 5
    assert pack_pieces(pieces_df.limit(0), 10).collect() == []


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(21)
    pieces_df = spark.createDataFrame(
        [(i, 0, rng.randint(1, 20)) for i in range(500)], PIECE_SCHEMA
    )
    expected, actual = (
        sorted(
            pack_pieces(pieces_df.repartition(n), 20, pieces_per_group=100).collect()
        )
        for n in (1, 5)
    )
    assert expected == actual


def test_packs_sample_data_with_minimal_padding(spark, sample_data, ids_of):
    rows = packed_documents(spark, sample_data).collect()
    expected = []
    for document in Corpus(spark, sample_data)["documents"].collect():
        token_ids = np.array(ids_of(document.text), "<u4")
        for piece_index, piece in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (
                    document.doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 4096)
        <= 1.01 * sum(row.length for row in rows) / 4096 + 1
    )
