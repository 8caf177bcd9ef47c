"""Small synthetic corpora and simple reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
LABEL_SCHEMA = "doc_id long, label string"
# Syllables used to generate words in each synthetic test language.
SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ou", "ly", "and"),
    "de": ("sch", "ung", "keit", "ü", "pf", "ein", "tz"),
    "fr": ("eau", "é", "oi", "que", "ç", "aux", "ier"),
    "es": ("ción", "ñ", "ado", "rr", "os", "ja", "í"),
}
INVALID_VECTORS = (
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def make_embeddings_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    return spark.createDataFrame(list(enumerate(matrix.tolist())), EMBEDDING_SCHEMA)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component, using depth-first search from the smallest nodes up."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def uses_python(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().optimizedPlan().toString()
        )
    )
