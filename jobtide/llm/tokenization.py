"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import re
import string
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtide.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    release_free_memory,
    unpack,
)
from jobtide.llm.words import split_words

ID_BYTES = 4
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PIECE_FIELDS = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

MAX_CACHE_BYTES = 40 << 20
ENTRY_OVERHEAD_BYTES = 150
# Latin-1 letters. A plain word is a sequence of these with optional trailing punctuation.
LETTERS = string.ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{re.escape(string.punctuation)}]*)")
# Checks whether a tokenizer supports per-word encoding. Covers whitespace variants, mixed case and punctuation.
PROBE_TEXT = (
    f" It's  one\ttext,\r\nof 12\v3 \u0301words\f.\n\nΟΣ {LETTERS} Word"
    + " Word".join(string.punctuation)
    + " "
)


class WordTokenCache(dict):
    """Lazily populated cache of packed token ids per word. Stops adding entries once it is full.

    Normalization and pre-tokenization dominate tokenizer runtime. Plain words skip both: their letters are mapped
    through a precomputed per-character translation table and passed directly to the subword model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.subwords = tokenizer.model.tokenize
        self.room = MAX_CACHE_BYTES
        self.spelling = {ord(letter): self._spelled(letter) for letter in LETTERS}

    def __missing__(self, word: str) -> bytes:
        if not (match := PLAIN_WORD_PATTERN.fullmatch(word)):
            ids = _encode_text(self.tokenizer, word)
        elif (letters := match[1].lower()) != word:
            ids = self[letters] + self[match[2]]
        else:
            ids = _pack_ids(
                [token.id for token in self.subwords(word.translate(self.spelling))]
            )
        self.room -= len(word) + len(ids) + ENTRY_OVERHEAD_BYTES
        if self.room >= 0:
            self[word] = ids
        return ids

    def _spelled(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer is not None
            else letter
        )


class TextEncoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers.

    If the tokenizer ignores whitespace and case, a word's ids do not depend on context, so each distinct word is
    encoded once. Falls back to encoding full texts if per-word encoding gives different ids for the probe text.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_ids = WordTokenCache(self.tokenizer)
        probe = PROBE_TEXT + " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.by_word = _encode_text(self.tokenizer, probe) == b"".join(
            self.word_ids[word] for word in probe.split()
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [
                _encode_text(self.tokenizer, text or "") for text in texts.to_pylist()
            ]
        words = split_words(texts)
        ids = [
            self.word_ids[word]
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        data, sizes = unpack(
            pa.array(ids, pa.large_binary()).take(words.codes), np.uint8
        )
        return [
            data[start:stop].tobytes()
            for start, stop in pairwise(
                lengths_to_offsets(sizes)[lengths_to_offsets(words.lengths)]
            )
        ]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str | Path, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id` and split the result into pieces of at most `max_tokens` ids.

    Only documents over the limit are split, into full pieces plus a remainder. Each row has `doc_id`, `piece` (its
    index), `start` (its token offset in the document), `length` and `ids` (little-endian unsigned 32-bit integers).
    `tokenizer_file` is the JSON file of a `tokenizers` model; it is read on the driver and broadcast.

    Null or empty text produces only `eos_id`. Every row is processed, including duplicates and rows with a null
    `doc_id`. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError(f"capacity must be positive, not {max_tokens}")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes = _pack_ids([eos_id])

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            piece_bytes = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
            yield doc_id, piece_index, start, len(piece_bytes) // ID_BYTES, piece_bytes

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text"):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            encoded = zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            rows = [
                row
                for doc_id, ids in encoded
                for row in split_into_pieces(doc_id, ids + eos_bytes)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, PIECE_FIELDS))
        del encoder
        release_free_memory()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
