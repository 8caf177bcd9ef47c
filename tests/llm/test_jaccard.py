import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.llm import jaccard
from jobtide.llm.jaccard import (
    deduplicate_similar_texts,
    cluster_similar_texts,
    count_similar_texts,
    find_similar_text_pairs,
)
from jobtide.llm.queries import Corpus, document_groups
from jobtide.llm.shingles import ShingleSets, SimilaritySettings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    reference_connected_components,
    tokenize_words,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(
    texts: dict[int, str | None], similarity: SimilaritySettings = SimilaritySettings()
) -> list[tuple]:
    sets = {
        doc_id: make_shingles(text, similarity.words) for doc_id, text in texts.items()
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= similarity.percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    components = reference_connected_components(sets, edges)
    return sorted((doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"edit{rng.randrange(10**6)}"]
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate edited copies, sliding windows and shared passages, with many pairs above and below the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(5, 150)) for _ in range(25)]
    for _ in range(250):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    shared_prefix = generate_text(rng, 70)
    words = generate_text(rng, 400).split()
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(8, 30))}" for _ in range(60)
    ]
    texts += [
        " ".join(words[start : start + rng.randint(20, 40)])
        for start in rng.choices(range(360), k=120)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One two",
        "one\v\fTWO ",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 5,
        "x " * 50,
        "x " * 4,
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.none() | st.text("aAbé \n\x1c", max_size=30), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_distinct_count_match_reference(texts, width):
    actual = ShingleSets.of(pa.array(texts, pa.string()), width)
    expected = [make_shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert len(set(actual.digests().to_pylist())) == len(set(map(frozenset, expected)))


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(2, 50), SimilaritySettings(3, 90)],
    ids=str,
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr("jobtide.llm.shingles.SHINGLES_PER_BUCKET", 100)
    texts = generate_near_duplicates(similarity.percent)
    actual = cluster_similar_texts(
        make_documents_df(spark, texts), similarity
    ).collect()
    assert sorted(actual) == brute_force_dedup(dict(enumerate(texts)), similarity)


def test_pairs_have_exact_jaccard_scores_and_connect_every_cluster(spark):
    texts = dict(enumerate(generate_near_duplicates(8)))
    rows = [*texts.items(), *list(texts.items())[:20], (None, "a b")]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"jaccard": F.lit("own"), "node": F.lit(0)}
    )
    pairs = find_similar_text_pairs(df).collect()
    sets = {doc_id: make_shingles(text, 5) for doc_id, text in texts.items()}
    assert all(
        a > b and 0.75 <= score == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b, score in pairs
    )
    assert len(set(pairs)) == len(pairs)
    components = reference_connected_components(texts, [pair[:2] for pair in pairs])
    assert components == {
        doc_id: component_id for doc_id, _, component_id in brute_force_dedup(texts)
    }


def test_finds_all_pairs_among_variants_of_one_document(spark):
    original = generate_text(random.Random(9), 100)
    texts = [original, *(f"{original} edit{i}" for i in range(11))]
    pairs = find_similar_text_pairs(make_documents_df(spark, texts)).collect()
    assert sorted((pair.other_id, pair.doc_id) for pair in pairs) == list(
        combinations(range(len(texts)), 2)
    )


def test_similar_text_counts_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 3)
    texts = generate_near_duplicates(10)
    sets = [make_shingles(text, 5) for text in texts]
    expected = [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            expected[a] += 1
            expected[b] += 1
    df = spark.createDataFrame(
        [*enumerate(texts), *enumerate(texts[:20]), (None, "a b")], DOCUMENT_SCHEMA
    )
    assert sorted(count_similar_texts(df).collect()) == list(enumerate(expected))


def test_clustering_handles_edge_cases_and_inclusive_threshold(spark):
    long_text = generate_text(random.Random(3), 60_000)
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "a b c d e f"),
        (4, long_text),
        (4, "short"),
        (5, f"{long_text} more"),
        (5, f"{long_text} more"),
        (6, f"{long_text[: len(long_text) // 2]} other"),
        (None, long_text),
        (7, None),
        (8, None),
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"size": F.lit(0), "component_id": F.lit("own")}
    )
    components = {
        row.doc_id: row.component_id for row in cluster_similar_texts(df).collect()
    }
    assert components == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A b c"),
        (3, None),
        (4, None),
        (5, "d"),
        (5, "e f g h i j"),
        (None, "z"),
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "component_id", F.lit("own")
    )
    deduplicated_df = deduplicate_similar_texts(df)
    assert deduplicated_df.columns == df.columns
    expected = [(1, "a b c"), (3, None), (4, None), (5, "e f g h i j")]
    assert sorted(deduplicated_df.collect()) == [(*row, "own") for row in expected]


def test_empty_input_returns_no_rows_with_expected_schema(spark):
    clusters_df = cluster_similar_texts(make_documents_df(spark, []))
    assert clusters_df.collect() == []
    assert clusters_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    pairs_df = find_similar_text_pairs(make_documents_df(spark, []))
    assert pairs_df.collect() == []
    assert pairs_df.dtypes == [
        ("doc_id", "bigint"),
        ("other_id", "bigint"),
        ("jaccard", "double"),
    ]


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    candidate_counts = []
    verify = jaccard._verify
    original = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randint(1, 2)) for _ in range(1_000)]
    texts += [f"{shared_prefix} {generate_text(rng, 18)}" for _ in range(1_000)]
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or verify(pairs, *args),
    )
    rows = cluster_similar_texts(make_documents_df(spark, texts)).collect()
    assert all(
        row.component_id == (0 if row.doc_id < 1_000 else row.doc_id) for row in rows
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_sample_data_clusters_match_brute_force(spark, sample_data):
    texts = dict(
        Corpus(spark, sample_data)["documents"].select("doc_id", "text").collect()
    )
    assert sorted(document_groups(spark, sample_data).collect()) == brute_force_dedup(
        texts
    )
