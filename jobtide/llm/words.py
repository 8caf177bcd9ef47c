"""Batch tokenisation with dictionary encoding, so downstream processing runs once per distinct word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtide.llm.batches import lengths_to_offsets, pack_segments, unpack

NON_ASCII_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x00-\x7F]+"
ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)


@dataclass(frozen=True)
class EncodedWords:
    """`codes` holds the words of all texts in order, as indices into `vocabulary`; `lengths` is the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    lengths = word_lists.value_lengths().to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    if len(empty_indices):
        words = words.filter(pc.not_equal(words, ""))
        text_indices = (
            np.searchsorted(lengths_to_offsets(lengths), empty_indices, side="right")
            - 1
        )
        lengths -= np.bincount(text_indices, minlength=len(lengths))
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything except letters and combining marks with spaces. Nulls become empty strings."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(
            texts.fill_null(""), NON_ASCII_NON_LETTER_PATTERN, " "
        )
    )
    data, lengths = unpack(lowercased, np.uint8)
    cleaned = np.frombuffer(
        data.tobytes().translate(ASCII_NON_LETTERS_TO_SPACES), np.uint8
    )
    return pack_segments(cleaned, lengths).view(pa.string())
