"""Text normalization for labels and file headers."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.common import ColumnOrName, as_column

FOLDER_NAME_BYTES, ABRIDGED_LETTERS = 230, 80
# Matches locale-dependent characters, the truncation marker (~), and Spark's default partition name for nulls.
INVALID_PARTITION_VALUE_PATTERN = r"[\P{Print}~]|\A__HIVE_DEFAULT_PARTITION__\z"
LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))

# Maps each accented Latin letter to the base letter of its Unicode decomposition.
BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for block in LATIN_BLOCKS
    for letter in map(chr, block)
    if not unicodedata.is_normalized("NFD", letter)
}

# Conventional ASCII equivalents for letters and punctuation that have no decomposition.
ASCII_TRANSLITERATIONS = {
    "ß": "ss",
    "ẞ": "SS",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "þ": "th",
    "Þ": "Th",
    "ø": "o",
    "Ø": "O",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "Ð": "D",
    "ł": "l",
    "Ł": "L",
    "ı": "i",
    "ª": "a",
    "º": "o",
    "¹": "1",
    "²": "2",
    "³": "3",
    "‐": "-",
    "‑": "-",
    "–": "-",
    "—": "--",
    "…": "...",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "\N{NO-BREAK SPACE}": " ",
}


def blank_as_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", as_column(text))


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents from `text`, handling both precomposed letters and combining marks."""
    translated = F.translate(
        text, "".join(BASE_LETTERS), "".join(BASE_LETTERS.values())
    )
    return F.regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")


def ascii_fold(text: ColumnOrName) -> Column:
    """Transliterate Latin text to ASCII, preserving case and spaces. Other scripts are left unchanged."""
    single_char_map = {
        source: target
        for source, target in ASCII_TRANSLITERATIONS.items()
        if len(target) == 1
    }
    folded = F.translate(
        strip_accents(text), "".join(single_char_map), "".join(single_char_map.values())
    )
    for source, target in ASCII_TRANSLITERATIONS.items():
        if source not in single_char_map:
            folded = F.replace(folded, F.lit(source), F.lit(target))
    return folded


def folder_name(label: ColumnOrName) -> Column:
    """Return a unique partition value for `label` that is safe on any file system and in any locale.

    Short printable ASCII labels are used as is. Others are truncated, sanitized and suffixed with a hash.
    """
    label = as_column(label)
    # Spark percent-encodes most punctuation in partition paths, using three bytes per character.
    is_within_limit = (
        F.length(label) + 2 * F.regexp_count(label, F.lit(r"\p{Punct}"))
        <= FOLDER_NAME_BYTES
    )
    prefix = F.regexp_replace(
        strip_accents(F.left(label, F.lit(ABRIDGED_LETTERS))), r"[^A-Za-z0-9 ]", "_"
    )
    return F.when(
        is_within_limit & ~label.rlike(INVALID_PARTITION_VALUE_PATTERN), label
    ).otherwise(F.concat(prefix, F.lit("~"), F.md5(label)))


def header_to_column_name(header: str) -> str:
    """The column that a header field names: 'CNAE 2.0 Classe' gives 'cnae_2_0_classe'."""
    chars = (
        char
        for char in unicodedata.normalize("NFD", header)
        if not unicodedata.combining(char)
    )
    return re.sub("[ ./]", "_", "".join(chars).lower())


def decode_text(content: ColumnOrName, encoding: Column) -> Column:
    """Decode bytes to a string. Invalid UTF-8 becomes replacement characters, so a bad byte never drops a record."""
    content = as_column(content)
    utf8_text = F.make_valid_utf8(content.cast("string"))
    return F.when(encoding == "UTF-8", utf8_text).otherwise(
        F.call_function("decode", content, encoding)
    )
