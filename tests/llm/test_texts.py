"""Tests comparing vectorised word splitting and shingling with plain Python."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlake.llm.sampling import MAX_NEAR_DUPLICATES, labelled_sample
from lotlake.llm.texts import hash_shingles, split_on_whitespace
from tests.llm.corpus import table

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*"aAbÉé\0 \n\x0b\u00a0", "a" * 8]), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes = hash_shingles(
        split_on_whitespace(pa.array(["sliced off", *texts])[1:]).hashes(),
        width,
        keep_short=True,
    )
    pairs = set()
    for text, row in zip(texts, hashes, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
        shingles = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs.update(zip(shingles, row.tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_sample_is_order_independent_and_respects_byte_and_duplicate_limits(spark):
    rows = [("common", f"text {i}") for i in range(3000)] + [
        ("rare", "only one"),
        ("rare", "x" * 50_000),
    ]
    rows += [("copied", " ".join(map(str, range(40))) + f" {i}") for i in range(30)]
    input_dfs = (
        table(spark, ordered_rows, label="string", text="string")
        for ordered_rows in (rows, rows[::-1])
    )
    forward_sample, reversed_sample = (labelled_sample(df, 30_000) for df in input_dfs)
    labels = forward_sample.rows["label"].to_pylist()
    assert forward_sample == reversed_sample and labels.count("rare") == 1
    assert (
        100 < labels.count("common") < 10_000 / 64
        and labels.count("copied") <= 2 * MAX_NEAR_DUPLICATES
    )
