"""Tests comparing benchmark leak detection and the Hamming index with brute-force search."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from lotlake.llm.decontamination import (
    FULL_WEIGHT,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from lotlake.llm.simhash import HammingIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    words,
)


def make_benchmark_df(spark, texts):
    return table(spark, list(enumerate(texts)) * 2, item_id="int64", text="string")


def shingle_list(text: str | None) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(tokens[offset:] for offset in range(5))))


def compute_expected_leaks(
    texts: list[str | None], items: list[str]
) -> dict[tuple[int, int], float]:
    bags = [Counter(shingle_list(item)) for item in items]
    item_counts = Counter(shingle for bag in bags for shingle in bag)

    def sum_weights(bag: Counter) -> int:
        return sum(
            count * (FULL_WEIGHT // max(item_counts[shingle], 1))
            for shingle, count in bag.items()
        )

    leaks = {}
    for doc_id, shingles in enumerate(map(shingle_list, texts)):
        for item_id, bag in enumerate(bags):
            windows = (
                Counter(shingles[start : start + bag.total()])
                for start in range(max(len(shingles) - bag.total() + 1, 1))
            )
            if (
                max_similarity := max(
                    sum_weights(window & bag) / sum_weights(window | bag)
                    for window in windows
                )
            ) >= 0.75:
                leaks[doc_id, item_id] = max_similarity
    return leaks


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (17, 6)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 22, replace=False))
        for i in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    query_indices, match_indices, _ = HammingIndex(fingerprints, radius, blocks).within(
        queries
    )
    assert np.array_equal(
        (query_indices, match_indices),
        np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius),
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(shard_words=250)],
    ids=["one shard", "several shards"],
)
def test_leaks_match_brute_force_window_search(spark, search):
    rng = Random(2)
    template = "which of the following is the best answer to this question"
    items = [
        f"{template} {' '.join(words(rng, size))}" for size in (6, 20, 20, 45, 70, 110)
    ]
    texts = [
        f"{generate_text(rng, 2)} {template} {generate_text(rng, 3)}",
        *EDGE_CASE_TEXTS,
    ]
    for item in items:
        tokens = item.split()
        variants = [
            tokens,
            tokens[:-1],
            [*tokens[:14], "changed", *tokens[15:]],
            tokens[: len(tokens) // 2],
        ]
        texts += [
            f"{generate_text(rng, 2)} {' '.join(variant)} {generate_text(rng, 1)}"
            for variant in variants
        ]
        texts += [",\n".join(tokens).upper(), " ".join(tokens[1:])]

    rows_by_id = collect_by_id(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, items), search)
    )
    leaks = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows_by_id.values()
        for leak in row.leaks
    }
    assert leaks == pytest.approx(compute_expected_leaks(texts, items))
    assert (
        len(rows_by_id) == len(texts)
        and not rows_by_id[0].contaminated
        and 0.75 <= min(leaks.values()) < 0.9
    )


def test_locates_leak_at_end_of_long_text_and_drops_contaminated_rows(spark):
    rng = Random(3)
    item = " ".join(words(rng, 30, "es"))
    filler = " ".join(words(rng, 250_000))
    texts = [
        f"{filler} {item} {item}",
        "Tiny, item!",
        "Tiny, item!",
        "tiny other item",
        None,
    ]
    docs_df = documents(spark, texts, [1, None, None, 1, 2])
    benchmark_df = make_benchmark_df(spark, [item, "tiny item", None, "", "?!"])
    leaks = [
        tuple(leak)
        for row in find_leaks(docs_df, benchmark_df).collect()
        for leak in row.leaks
    ]
    assert sorted(leaks) == [
        (0, 250_000, 30, 0, 1.0),
        (1, 0, 2, 0, 1.0),
        (1, 0, 2, 0, 1.0),
    ]
    assert drop_contaminated(docs_df, benchmark_df).collect() == docs_df.collect()[3:]


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        not find_leaks(documents(spark, ["some text"]), make_benchmark_df(spark, []))
        .first()
        .contaminated
    )
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_df(spark, ["some text"])
        ).collect()
        == []
    )
