"""Exact Jaccard similarity self-join on word shingles, returning either similar pairs or their connected components.

Identical shingle sets are deduplicated into one node. A pair of nodes is verified only if their adaptive prefixes
share the required number of tokens. Grouping joins the prefixes in two passes, so that the cost of a near-duplicate
cluster is roughly linear in its size rather than quadratic:

1. Compare each node with only two representatives from its posting lists. This connects most of each group.
2. Compare each node with all candidates in other components, so no edge that could change a group is missed.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from lotlake.functions.binding import with_columns_once
from lotlake.llm.arrays import RaggedArray
from lotlake.llm.components import connected_components
from lotlake.llm.prefixes import build_prefix_postings
from lotlake.llm.shingle_sets import build_filtered_sets
from lotlake.llm.texts import sanitise_text
from lotlake.operators.joins import (
    broadcast_if_small,
    join_salted,
    join_with_adaptive_skew,
)
from lotlake.session import Stage, scratch, ship_package, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.75

_POSTING = ("node", "size", "shared", "rank", "matches")


class SimilarPairs(NamedTuple):
    """Join result: ``members`` maps rows to a ``class_id``; ``links`` pairs similar classes (``left``, ``right``)."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Return each similar pair once with its ``similarity``, using the rules of ``find_near_duplicate_groups``.

    Rows with the same shingle set form one class, so exact duplicates are not paired; rows with no words have no
    class. The output is quadratic in the size of a cluster of distinct near-duplicates, so prefer
    ``find_near_duplicate_groups`` when only the groups are needed.
    """
    ratio = _to_fraction(threshold)
    with scratch(documents.sparkSession) as materialise:
        rows, sets, postings = _build_index(
            documents.select(key, sanitise_text(text)),
            shingle_words,
            ratio,
            materialise,
        )
        candidates = _remaining_candidates(
            postings.withColumn("component", col("node")), ratio, materialise
        )
        links = _verified(candidates.select("left", "right"), sets, ratio)
        return SimilarPairs(
            stage(rows.toDF(key, "n_shingles", "class_id")), stage(links)
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` (the smallest key in its group) and ``component_size``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Two texts match if their exact similarity is at least ``threshold``. Null texts and texts with no
    words never match. There is one output row per input row, even for null or duplicate keys; ``component_id`` is
    null only if all keys in the group are null. Other columns are ignored. Empty input returns no rows.
    """
    ratio = _to_fraction(threshold)
    with scratch(documents.sparkSession) as materialise:
        rows, sets, postings = _build_index(
            documents.select(key, sanitise_text(text)),
            shingle_words,
            ratio,
            materialise,
        )
        labelled = _with_component(
            rows,
            broadcast_if_small(_find_components(sets, postings, ratio, materialise)),
        )
        component_stats = labelled.groupBy("component").agg(
            F.min("key").alias("first"), count("*").alias("members")
        )
        groups = broadcast_if_small(
            component_stats.where((col("members") > 1) & col("component").isNotNull())
        )
        return stage(
            labelled.join(groups, "component", "left").select(
                col("key").alias(key),
                col("size").alias("n_shingles"),
                coalesce("first", "key").alias("component_id"),
                coalesce("members", lit(1)).alias("component_size"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each ``find_near_duplicate_groups`` group, keeping one unchanged row with the smallest key.

    Texts with no words never match, so they are all retained.
    """
    text_hash = xxhash64(sanitise_text(text))
    # Keys may not be unique, so identify rows by key and text hash. Rows equal in both are deduplicated separately.
    keyed = documents.select(
        struct(col(key).isNull(), key, text_hash.alias("_text")).alias("key"),
        sanitise_text(text),
    )
    groups = find_near_duplicate_groups(
        keyed.toDF("key", "text"), threshold, shingle_words, "key"
    )
    duplicate_ids = (
        groups.where(col("component_size") > 1)
        .groupBy(xxhash64(col("key")[key], "key._text").alias("identity"))
        .agg(count_if(col("key") == col("component_id")).alias("firsts"))
        .where(col("firsts") != 1)
    )
    wrapped = documents.select(
        struct("*").alias("row"), xxhash64(key, text_hash).alias("identity")
    )
    flagged = wrapped.join(broadcast_if_small(duplicate_ids), "identity", "left")
    deduplicated = flagged.where(col("firsts") > 1).dropDuplicates(["identity"])
    return (
        flagged.where(col("firsts").isNull()).unionByName(deduplicated).select("row.*")
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _build_index(
    texts: DataFrame, width: int, threshold: Fraction, materialise: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows (``key``, ``size``, ``node``), the distinct candidate shingle sets and their prefix postings."""
    if width < 1:
        raise ValueError("shingle_words must be positive")
    ship_package(texts.sparkSession)
    rows = materialise(build_filtered_sets(texts.toDF("key", "text"), width, threshold))
    sets = materialise(
        rows.where(length("shingles") > 0)
        .select("node", "size", "shingles")
        .dropDuplicates(["node"])
    )
    postings = materialise(
        build_prefix_postings(sets, sets.agg(F.sum("size")).first()[0] or 0, threshold)
    )
    return rows.drop("shingles"), sets, postings


def _find_components(
    sets: DataFrame, postings: DataFrame, threshold: Fraction, materialise: Stage
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    initial = materialise(
        connected_components(
            _verified(_leader_candidates(postings, threshold), sets, threshold),
            materialise,
        )
    )
    candidates = _remaining_candidates(
        _with_component(postings, broadcast_if_small(initial)), threshold, materialise
    )
    cross_edges = (
        _verified(candidates, sets, threshold)
        .select("left_component", "right_component")
        .toDF("left", "right")
    )
    merged = materialise(connected_components(cross_edges, materialise))
    members = initial.where(col("node") != col("component")).toDF("member", "node")
    return (
        _with_component(members, broadcast_if_small(merged))
        .select(col("member").alias("node"), "component")
        .union(merged)
    )


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _leader_candidates(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each node with its lowest-``oddity`` candidate (likely the original) and its lowest-hash candidate."""

    def select_leader(priority_col: str) -> Column:
        fields = (min_by(name, priority_col).alias(name) for name in _POSTING)
        return struct(
            *fields,
            lit(priority_col).alias("election"),
            F.min(priority_col).alias("priority"),
        )

    token_leaders = (
        postings.groupBy("token")
        .agg(
            array(select_leader("oddity"), select_leader("node")).alias("leaders"),
            count("*").alias("members"),
        )
        .where(col("members") > 1)
    )
    joined = join_with_adaptive_skew(
        postings.select("token", struct(*_POSTING).alias("one")),
        token_leaders,
        ["token"],
    )
    posting_pairs = joined.select("one", explode("leaders").alias("other"))
    pair_cols = (col("one.node").alias("left"), col("other.node").alias("right"))
    best = (
        _matching_pairs(
            posting_pairs, threshold, *pair_cols, "other.election", "other.priority"
        )
        .groupBy("left", "election")
        .agg(min_by("right", "priority").alias("right"))
    )
    return (
        best.select(least("left", "right"), greatest("left", "right"))
        .toDF("left", "right")
        .distinct()
    )


def _remaining_candidates(
    postings: DataFrame, threshold: Fraction, materialise: Stage
) -> DataFrame:
    """Return all cross-component candidate pairs, without self-joining the largest component of a posting list."""
    token_stats = (
        postings.groupBy("token", "component")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("token")
        .agg(
            max_by("component", "members").alias("main"),
            F.min("size").alias("smallest"),
            count("*").alias("parts"),
        )
        .where(col("parts") > 1)
    )
    can_reach_threshold = col("shared") >= _required_overlap(
        col("size"), col("smallest"), threshold
    )
    eligible = materialise(
        postings.join(broadcast_if_small(token_stats), "token")
        .where(can_reach_threshold)
        .select(
            "token",
            struct(
                *_POSTING, "component", (col("component") == col("main")).alias("main")
            ),
        )
        .toDF("token", "other")
    )
    joined = join_salted(
        eligible, eligible.where(~col("other.main")).toDF("token", "one"), ["token"]
    )
    posting_pairs = joined.where(
        col("other.main") | (col("one.component") < col("other.component"))
    )
    # Which node is ``one`` varies by posting list, so order each pair to count all its matches under the same key.
    is_ascending = col("one.node") < col("other.node")
    pair_cols = (
        when(is_ascending, col(first)[field])
        .otherwise(col(second)[field])
        .alias(side + suffix)
        for side, first, second in (("left", "one", "other"), ("right", "other", "one"))
        for field, suffix in (("node", ""), ("component", "_component"))
    )
    return _matching_pairs(posting_pairs, threshold, *pair_cols)


def _required_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return ceil(
        (size + other_size)
        * threshold.numerator
        / (threshold.numerator + threshold.denominator)
    )


def _matching_pairs(
    posting_pairs: DataFrame, threshold: Fraction, *pair_cols: Column | str
) -> DataFrame:
    """Group token-joined postings (``one``, ``other``) by ``pair_cols`` and keep pairs with enough prefix matches.

    With both set sizes known, the required overlap is exact, which shortens both prefixes further.
    """
    left, right = col("one"), col("other")
    min_overlap = _required_overlap(left["size"], right["size"], threshold)
    min_matches = least(left["matches"], right["matches"])
    for side in (left, right):
        posting_pairs = posting_pairs.where(
            (side["shared"] >= min_overlap)
            & (side["rank"] < side["size"] - min_overlap + min_matches)
        )
    return (
        posting_pairs.where(left["node"] != right["node"])
        .groupBy(*pair_cols)
        .agg((count("*") >= F.min(min_matches)).alias("enough"))
        .where("enough")
        .drop("enough")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet ``threshold``, with their ``similarity``. Only candidates' sets are shuffled."""
    pairs = broadcast_if_small(pairs)
    left, right = (
        sets.toDF(side, f"{side}_size", f"{side}_shingles")
        for side in ("left", "right")
    )
    joined = right.join(pairs, "right").join(left.join(pairs, "left", "semi"), "left")
    with_overlap = with_columns_once(
        joined,
        overlap=arrow_udf(_count_overlaps, "long")("left_shingles", "right_shingles"),
    )
    overlap = col("overlap")
    sizes = (col("left_size"), col("right_size"))
    similarity = (overlap / (sum(sizes) - overlap)).alias("similarity")
    return with_overlap.where(overlap >= _required_overlap(*sizes, threshold)).select(
        *pairs.columns, similarity
    )


def _count_overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(
        RaggedArray.from_binary(left, np.uint64),
        RaggedArray.from_binary(right, np.uint64),
    )
    counts = (
        np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b) for a, b in pairs
    )
    return pa.array(np.fromiter(counts, np.int64))
