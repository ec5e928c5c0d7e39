"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from lotlake.llm import jaccard_join
from lotlake.llm.arrays import RaggedArray
from lotlake.llm.components import connected_components
from lotlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from lotlake.llm.prefixes import choose_required_matches
from lotlake.session import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, table, words


def build_shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def compute_expected_clusters(
    shingle_sets: list[set], threshold: Fraction
) -> list[int]:
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and left
            and len(left & right) >= threshold * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(
            rng, rng.randint(0, 2), "es"
        )
    return edited


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(3, 4), 5), (Fraction(1, 2), 2)]
)
def test_groups_and_pairs_match_brute_force(spark, threshold, width):
    rng, token_lists = Random(1), []
    passage = words(rng, 60)
    for size in [8, 20, 40, 80, 150] * 4:
        variants = [words(rng, size)]
        for _ in range(20):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 15)
                )
            )
        token_lists += variants
    token_lists += [
        passage + words(rng, suffix_length, "xx") for suffix_length in range(5, 45)
    ]
    numbers = list(map(str, range(16)))
    token_lists += [
        numbers,
        numbers[:13],
        [*numbers[:10], "just", "short"],
        ["Few", "WORDS"],
        ["few", "\nwords"],
        ["few"],
    ]
    texts = [" ".join(tokens) for tokens in token_lists] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)

    rows_by_id = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts), float(threshold), width)
    )
    shingle_sets = [build_shingle_set(text, width) for text in texts]
    expected = compute_expected_clusters(shingle_sets, threshold)
    assert [rows_by_id[i][1:] for i in range(len(texts))] == [
        (len(shingles), label, expected.count(label))
        for shingles, label in zip(shingle_sets, expected)
    ]

    members_df, edges_df = find_similar_pairs(
        documents(spark, texts), float(threshold), width
    )
    shingles_by_class = {
        row.class_id: frozenset(shingle_sets[row.doc_id])
        for row in members_df.dropna().collect()
    }
    similarities = {
        frozenset((a, b)): Fraction(len(a & b), len(a | b))
        for a, b in combinations(shingles_by_class.values(), 2)
    }
    actual_pairs = [
        (frozenset((shingles_by_class[left], shingles_by_class[right])), similarity)
        for left, right, similarity in edges_df.collect()
    ]
    assert dict(actual_pairs) == {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }
    assert len(dict(actual_pairs)) == len(actual_pairs) and len(
        shingles_by_class
    ) == len({frozenset(shingles) for shingles in shingle_sets if shingles})


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    verify = jaccard_join._verified
    candidate_counts = []

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rng = Random(2)
    original = words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original, 2)) for _ in range(1000)]
    assert {
        row.component_id
        for row in find_near_duplicate_groups(documents(spark, texts)).collect()
    } == {0}
    assert sum(candidate_counts) < 3 * len(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    long_text = " ".join(words(Random(3), 250_000))
    rows = [
        (5, long_text),
        (2, long_text + " more"),
        (None, long_text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
    ]
    rows += [(8, ""), (8, ""), (None, None)]
    docs_df = table(spark, rows, doc_id="int64", text="string")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [rows[1], *rows[4:]], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_extends_prefix_only_when_it_reduces_cost():
    uniform_frequencies = [50] * 200
    frequent_beyond_prefix = [1] * 28 + [2] + [10_000] * 171
    frequencies = RaggedArray(
        np.array(uniform_frequencies + frequent_beyond_prefix + [9]),
        np.array([0, 200, 400, 401]),
    )
    uniform_matches, skewed_matches, singleton_matches = choose_required_matches(
        frequencies, Fraction(3, 4)
    )
    assert uniform_matches > 1 and skewed_matches == singleton_matches == 1


def test_connects_chain_and_star_graphs_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edges = [
        *pairwise(range(60)),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    Random(4).shuffle(edges)
    labels = dict(
        connected_components(
            table(spark, edges, left="int64", right="int64"), stage
        ).collect()
    )
    assert labels == {
        **dict.fromkeys(range(60), 0),
        **dict.fromkeys([*range(100, 400), 500], 100),
        900: 900,
    }
