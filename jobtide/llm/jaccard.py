"""An exact Jaccard self-join on word shingles, prefix-filtered under multiple global orderings (Rong et al., 2013).

Under any global ordering, the prefixes of two similar sets share at least one shingle. Candidate pairs are generated
from prefixes ordered rarest first. Their prefixes must also overlap in ascending and descending hash order, and
only pairs that pass all three filters are verified against the full sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.columns import hash_bucket
from jobtide.llm.components import connected_components
from jobtide.llm.shingles import (
    SimilaritySettings,
    prefilter_by_sketch,
    shingle_set_digest,
    build_shingle_sets,
    build_sketches,
)
from jobtide.llm.staging import StagingArea, temporary_staging
from jobtide.runtime import broadcast_if_small, materialize, get_parallelism

# Shingles in at most this many sets are treated as equally rare, so only frequent shingles need their counts joined.
RARE_SHINGLE_THRESHOLD = 4
# Target number of sets per block when generating pairs from a shingle's posting list.
BLOCK_SETS = 256


def cluster_similar_texts(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster transitively similar texts into `doc_id`, `n_shingles` and `component_id` (the cluster's smallest id).

    Whole texts are compared, and identical sets are deduplicated before the join. Sets that share a prefix shingle
    are first compared with the most central one, which connects near-duplicates with one comparison each. Candidate
    pairs still in different components are then verified. This preserves connectivity without enumerating all pairs
    in a cluster. Shingles are compared by 64-bit hash.

    A null or empty text has no shingles and forms a singleton cluster. Rows with a null `doc_id` are dropped.
    Duplicate ids keep the text with the most shingles. Other columns are ignored, and empty input gives empty output.
    """
    return _cluster_documents(documents, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def find_similar_text_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return all similar pairs of distinct sets as `doc_id`, the smaller `other_id` and their exact `jaccard` index.

    Each set is represented by its smallest id. Other documents with that set are paired only with the representative,
    whose matches also apply to them. All candidates are verified, so cost and output are quadratic in cluster size.
    Unmatched texts produce no pairs. Nulls, empty texts and duplicate ids are handled as in `cluster_similar_texts`.
    """
    with temporary_staging(documents.sparkSession, "jaccard") as staging:
        doc_digests, representatives, sets = _deduplicate_shingle_sets(
            documents, similarity, staging
        )
        similar_pairs = _find_similar_pairs(sets, similarity, staging)
        duplicates = doc_digests.join(representatives, "digest").filter(
            F.col("doc_id") != F.col("node")
        )
        return materialize(
            similar_pairs.union(duplicates.select("doc_id", "node", F.lit(1.0))).toDF(
                "doc_id", "other_id", "jaccard"
            )
        )


def count_similar_texts(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each `doc_id` with `n_links`, the number of other documents with similar or identical text.

    The cost matches `find_similar_text_pairs`, since identical sets are counted without enumerating their pairs.
    Null or empty texts have no links. Null and duplicate ids are handled as in `cluster_similar_texts`.
    """
    with temporary_staging(documents.sparkSession, "jaccard") as staging:
        doc_digests, representatives, sets = _deduplicate_shingle_sets(
            documents, similarity, staging
        )
        doc_nodes = staging.store(
            doc_digests.join(representatives, "digest", "left").select(
                "doc_id", "node"
            ),
            "nodes",
        )
        doc_counts = staging.store(doc_nodes.dropna().groupBy("node").count(), "copies")
        both_directions = F.stack(F.lit(2), "node", "other", "other", "node").alias(
            "node", "other"
        )
        edges = _find_similar_pairs(sets, similarity, staging).select(both_directions)
        match_counts = edges.join(
            doc_counts.withColumnRenamed("node", "other"), "other"
        ).select("node", "count")
        totals = (
            match_counts.union(doc_counts.select("node", F.col("count") - 1))
            .groupBy("node")
            .agg(F.sum("count").alias("n"))
        )
        link_counts = (
            doc_nodes.dropna()
            .join(staging.store(totals, "totals"), "node")
            .select("doc_id", "n")
        )
        empty_docs = doc_nodes.filter(F.col("node").isNull()).select("doc_id", F.lit(0))
        return materialize(link_counts.union(empty_docs).toDF("doc_id", "n_links"))


def deduplicate_similar_texts(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_similar_texts`, preserving all columns.

    Texts are shuffled only for duplicate ids, to select the row that represented the id during clustering.
    """
    clusters = _cluster_documents(documents, similarity)
    is_representative = F.col("doc_id") == F.col("component_id")
    is_duplicate_id = F.col("n_rows") > 1
    excluded_ids = broadcast_if_small(
        clusters.filter(~is_representative | is_duplicate_id).select("doc_id")
    )
    unique_id_rows = documents.dropna(subset="doc_id").join(
        excluded_ids, "doc_id", "left_anti"
    )

    duplicate_ids = broadcast_if_small(
        clusters.filter(is_representative & is_duplicate_id).select("doc_id", "digest")
    )
    rows = documents.select("doc_id", "text", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    matched = rows.withColumn("digest", shingle_set_digest("text", similarity)).join(
        duplicate_ids, duplicate_ids.columns, "left_semi"
    )
    return (
        matched.dropDuplicates(["doc_id"]).select("row.*").unionByName(unique_id_rows)
    )


def _cluster_documents(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return cluster assignments, along with each id's shingle set `digest` and input row count (`n_rows`)."""
    with temporary_staging(documents.sparkSession, "jaccard") as staging:
        doc_digests, representatives, sets = _deduplicate_shingle_sets(
            documents, similarity, staging
        )
        components = _find_components(sets, similarity, staging)
        clusters = representatives.join(components, "node", "left").select(
            "digest", "component", "node"
        )
        component = F.coalesce("component", "node", "doc_id").alias("component_id")
        assigned = doc_digests.join(clusters, "digest", "left")
        return materialize(
            assigned.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component,
                "digest",
                "n_rows",
            )
        )


def _deduplicate_shingle_sets(
    documents: DataFrame, similarity: SimilaritySettings, staging: StagingArea
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each id's set `digest`, the smallest id (`node`) per digest, and the sets that pass the prefilter."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    sketches = staging.store(build_sketches(texts, similarity), "sketches")
    largest_set = F.max(F.struct("size", "digest", "required")).alias("set")
    doc_digests = sketches.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), largest_set
    )
    doc_digests = staging.store(
        doc_digests.select("doc_id", "n_rows", "set.*"), "members"
    )
    by_set = doc_digests.filter(F.col("size") > 0).groupBy("digest", "required")
    representatives = staging.store(
        by_set.agg(F.min("doc_id").alias("node")), "originals"
    )
    candidates = staging.store(
        prefilter_by_sketch(sketches, representatives).select("node", "digest"),
        "suspects",
    )
    return (
        doc_digests,
        representatives,
        staging.store(
            _recompute_candidate_shingles(texts, candidates, similarity), "sets"
        ),
    )


def _recompute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return `node` and `shingles` for the candidates. Rereading their texts is cheaper than storing every set."""
    candidate_keys = broadcast_if_small(candidates.withColumnRenamed("node", "doc_id"))
    sets = build_shingle_sets(
        texts.join(candidate_keys, "doc_id", "left_semi"), similarity
    )
    matched = sets.join(
        candidate_keys, ["doc_id", "digest"], "left_semi"
    ).dropDuplicates(["doc_id"])
    return matched.select(F.col("doc_id").alias("node"), "shingles")


def _find_components(
    sets: DataFrame, similarity: SimilaritySettings, staging: StagingArea
) -> DataFrame:
    """Compute and stage the sets' connected components, skipping candidate pairs already connected through a hub."""
    postings = _find_candidate_postings(
        staging.store(_build_prefix_index(sets, similarity, staging), "prefixes"),
        staging,
    )
    hub_pairs = postings.filter(
        (F.col("node") != F.col("hub.node")) & _passes_positional_filter("hub")
    )
    hub_pairs = staging.store(
        hub_pairs.select("node", F.col("hub.node").alias("other")).distinct(), "spokes"
    )
    hub_components = connected_components(
        _verify(hub_pairs, sets, similarity).drop("jaccard"), staging
    )

    cross_pairs = staging.store(
        _find_cross_component_candidates(postings, hub_components, staging), "bridges"
    )
    cross_edges = staging.store(
        _verify(cross_pairs, sets, similarity).drop("jaccard"), "links"
    )
    return (
        hub_components
        if cross_edges.isEmpty()
        else connected_components(hub_components.union(cross_edges), staging)
    )


def _find_similar_pairs(
    sets: DataFrame, similarity: SimilaritySettings, staging: StagingArea
) -> DataFrame:
    """Return all similar pairs of sets as `node`, the smaller `other` and `jaccard`.

    Each shingle's postings are hashed into blocks. Every pair of blocks has its own join key, which reduces skew
    by spreading a frequent shingle's pairs across many tasks.
    """
    postings = _find_candidate_postings(
        staging.store(_build_prefix_index(sets, similarity, staging), "prefixes"),
        staging,
    )
    block_counts = postings.groupBy("shingle").agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("blocks")
    )
    entries = postings.join(staging.store(block_counts, "blocks"), "shingle")
    block = hash_bucket(F.col("blocks"), "node")
    high_blocks = F.explode(F.sequence(block, F.col("blocks") - 1))
    low_blocks = F.explode(F.sequence(F.lit(0), block))
    fields = ("node", "size", "reach")
    join_keys = ["shingle", "low", "high"]
    num_partitions = get_parallelism(sets.sparkSession)
    left = entries.select(
        "shingle", block.alias("low"), high_blocks.alias("high"), *fields
    )
    right = entries.select(
        "shingle",
        low_blocks.alias("low"),
        block.alias("high"),
        F.struct(*fields).alias("partner"),
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )

    nodes = F.col("node"), F.col("partner.node")
    pairs = pairs.filter(
        ((F.col("low") < F.col("high")) | (nodes[0] > nodes[1]))
        & _passes_positional_filter("partner")
    )
    candidates = pairs.select(
        F.greatest(*nodes).alias("node"), F.least(*nodes).alias("other")
    ).distinct()
    return _verify(staging.store(candidates, "candidates"), sets, similarity)


def _prefix_length(size: Column, similarity: SimilaritySettings) -> Column:
    """Return the prefix length for a set of `size`: one more than the most shingles a similar set can be missing."""
    return (F.floor(size.cast("long") * (100 - similarity.percent) / 100) + 1).cast(
        "int"
    )


def _build_prefix_index(
    sets: DataFrame, similarity: SimilaritySettings, staging: StagingArea
) -> DataFrame:
    """Build an inverted index from each `shingle` in a set's rarest-first prefix to its `node`, `size` and `reach`.

    If a shingle is the first one shared with another set, the overlap is bounded by the shingles from there onward.
    `reach` is the largest set size that can still match given that bound (the positional filter of Xiao et al., 2008).
    """
    occurrences = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = staging.store(
        occurrences.groupBy("shingle")
        .count()
        .filter(F.col("count") > RARE_SHINGLE_THRESHOLD),
        "frequent",
    )
    by_count = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    frequent = (
        occurrences.join(broadcast_if_small(counts), "shingle")
        .groupBy("node")
        .agg(by_count.alias("frequent"))
    )

    suffix = F.coalesce("frequent", F.array().cast("array<long>"))
    size = F.size("shingles").cast("long")
    prefix = F.slice(
        F.concat(F.array_except("shingles", suffix), suffix),
        1,
        _prefix_length(size, similarity),
    )
    prefixes = sets.join(frequent, "node", "left").select(
        "node", size.alias("size"), prefix.alias("prefix")
    )
    postings = prefixes.select(
        "node", "size", F.posexplode_outer("prefix").alias("place", "shingle")
    )
    max_overlap = F.col("size") - F.col("place")
    max_match_size = F.floor(
        max_overlap * (100 + similarity.percent) / similarity.percent
    ) - F.col("size")
    return postings.select("shingle", "node", "size", max_match_size.alias("reach"))


def _passes_positional_filter(other: str) -> Column:
    return (F.col("size") <= F.col(f"{other}.reach")) & (
        F.col(f"{other}.size") <= F.col("reach")
    )


def _find_candidate_postings(prefixes: DataFrame, staging: StagingArea) -> DataFrame:
    """Return the postings that could have a match in their shingle's posting list, each with that list's `hub`.

    The hub is the set in which the shingle ranks earliest relative to its size, typically the source of edited copies.
    """
    centrality = F.struct(F.col("reach") / F.col("size"), F.bitwise_not("node"))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("entries"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max_by(F.struct("node", "size", "reach"), centrality).alias("hub"),
    )
    shared_shingles = staging.store(shingle_stats.filter(F.col("entries") > 1), "lists")
    can_match = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    return staging.store(
        prefixes.join(shared_shingles, "shingle")
        .filter(can_match)
        .select(*prefixes.columns, "hub"),
        "postings",
    )


def _find_cross_component_candidates(
    postings: DataFrame, components: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return all candidate pairs whose sets are in different components.

    At least one set in each pair is outside the component with the most postings for the shingle. Only those postings
    probe for matches, which avoids generating pairs within a large cluster.
    """
    component = F.coalesce("component", "node").alias("component")
    assigned = postings.join(components, "node", "left").select(
        "shingle", "node", "size", "reach", component
    )
    assigned = staging.store(assigned, "placed")
    posting_counts = assigned.groupBy("shingle", "component").count()
    majorities = posting_counts.groupBy("shingle").agg(
        F.count("*").alias("components"),
        F.max_by("component", F.struct("count", "component")).alias("majority"),
    )
    cross_postings = assigned.join(
        staging.store(majorities.filter(F.col("components") > 1), "majorities"),
        "shingle",
    )
    cross_postings = staging.store(cross_postings, "mixed")

    partners = cross_postings.select(
        "shingle", F.struct("node", "size", "reach", "component").alias("partner")
    )
    partner_component = F.col("partner.component")
    is_canonical_order = (partner_component == F.col("majority")) | (
        partner_component < F.col("component")
    )
    pairs = cross_postings.filter(F.col("component") != F.col("majority")).join(
        partners, "shingle"
    )
    return (
        pairs.filter(is_canonical_order & _passes_positional_filter("partner"))
        .select("node", F.col("partner.node").alias("other"))
        .distinct()
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return `node`, `other` and `jaccard` for pairs passing both hash-order prefix filters and the threshold."""
    nodes = candidates.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    candidate_sets = sets.join(broadcast_if_small(nodes), "node", "left_semi")
    pairs = candidates.join(candidate_sets.toDF("node", "ours"), "node").join(
        candidate_sets.toDF("other", "theirs"), "other"
    )

    set_columns = F.col("ours"), F.col("theirs")
    lengths = [_prefix_length(F.size(shingles), similarity) for shingles in set_columns]
    overlaps_asc = F.arrays_overlap(
        *(
            F.slice(shingles, 1, length)
            for shingles, length in zip(set_columns, lengths)
        )
    )
    overlaps_desc = F.arrays_overlap(
        *(
            F.slice(shingles, -length, length)
            for shingles, length in zip(set_columns, lengths)
        )
    )
    overlap = F.size(F.array_intersect(*set_columns)).cast("long")
    total_size = F.size("ours").cast("long") + F.size("theirs")
    is_similar = overlap * (100 + similarity.percent) >= total_size * similarity.percent
    jaccard = (overlap / (total_size - overlap)).alias("jaccard")
    return pairs.filter(F.when(overlaps_asc & overlaps_desc, is_similar)).select(
        "node", "other", jaccard
    )
