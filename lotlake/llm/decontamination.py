"""Detect benchmark items in documents, including reformatted or lightly edited copies.

Text is tokenised into lowercase alphanumeric words and scanned with item-length sliding windows, one word at a time.
Each window's SimHash is looked up in a Hamming index, and candidate items within the radius are verified by exact
weighted Jaccard similarity. Shingles are weighted by inverse item frequency, so a shared question template alone is
not a leak. A window is pruned before fingerprinting only if the shingles it shares with items of that length carry
too little weight to reach the threshold.

Verbatim copies are always detected. At the similarity threshold, about one window in fifty falls outside the default
radius, but each passage is covered by several windows.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lotlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    row_sums,
    to_struct_array,
)
from lotlake.llm.simhash import HammingIndex, compute_fingerprints
from lotlake.llm.texts import (
    split_alphanumeric_words,
    iter_chunks,
    hash_shingles,
    apply_text_udf,
    sanitise_text,
)
from lotlake.operators.joins import broadcast_if_small
from lotlake.session import scratch, ship_package, stage

FULL_WEIGHT = 120

_WINDOWS_PER_BATCH = 1 << 10
_SHINGLES_PER_BATCH = 1 << 15
_MATCH_FIELDS = {
    "item": np.int64,
    "start": np.int64,
    "n_words": np.int64,
    "hamming": np.int64,
    "similarity": float,
}
_MATCHES_SCHEMA = "array<struct<item: long, start: long, n_words: long, hamming: long, similarity: double>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. The benchmark is broadcast in shards of ``shard_words``, with one corpus scan each.

    Weights are computed over the whole benchmark, but a shingle absent from a shard gets full weight in that shard.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    radius: int = 17
    blocks: int = 6
    shard_words: int = 1 << 21


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``contaminated`` flag, highest ``similarity`` (0 if no match) and ``leaks``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A leak is an item's best-matching window, the earliest
    if tied, with its ``start`` and ``n_words`` in words, ``hamming`` distance and ``similarity``. A text shorter than
    an item is treated as one window. An item shorter than a shingle must match in full. Texts and items that are null
    or have no words never match, and duplicate items count once. Each input row produces one output row, even with a
    null or duplicate key. Other columns are ignored. Either input may be empty.
    """
    hashed = documents.select(
        col(key).alias("key"), xxhash64(sanitise_text(text_col)).alias("text_hash")
    )
    leaks_by_text = (
        _match_benchmark(documents, benchmark, config, text_col)
        .distinct()
        .groupBy("text_hash")
        .agg(sort_array(collect_list("leak")).alias("leaks"))
    )
    return hashed.join(broadcast_if_small(leaks_by_text), "text_hash", "left").select(
        col("key").alias(key),
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag as contaminated, leaving the rest unchanged."""
    contaminated_hashes = broadcast_if_small(
        _match_benchmark(documents, benchmark, config, text_col)
        .select("text_hash")
        .distinct()
    )
    hashed = documents.select(
        struct("*").alias("row"), xxhash64(sanitise_text(text_col)).alias("text_hash")
    )
    return hashed.join(contaminated_hashes, "text_hash", "anti").select("row.*")


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig, text_col: str
) -> DataFrame:
    """Match documents against each benchmark shard and return rows of ``text_hash`` and ``leak``."""
    spark = documents.sparkSession
    ship_package(spark)
    with scratch(spark) as materialise:
        words = apply_text_udf(spark, _word_hashes, "binary", "text").alias("words")
        distinct_items = (
            benchmark.select("item_id", words).where(length("words") > 0).distinct()
        )
        items = materialise(
            distinct_items.withColumn("item", monotonically_increasing_id())
        )
        item_words = items.select("item", col("words").alias("text"))
        item_shingles = materialise(
            item_words.mapInArrow(
                partial(_item_shingles, config.shingle_words), "item long, shingle long"
            )
        )
        shared_shingles = (
            item_shingles.groupBy("shingle").count().where(col("count") > 1)
        )
        num_shards = (
            int(items.agg(F.sum(length("words") / 8)).first()[0] or 0)
            // config.shard_words
            + 1
        )

        shard_matches = []
        for shard in range(num_shards):
            in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard
            counts = shared_shingles.join(
                item_shingles.where(in_shard), "shingle", "semi"
            ).toArrow()
            matcher = _ShardMatcher(
                items.where(in_shard).select("item", "words").toArrow(), counts, config
            )
            matches = inline(
                apply_text_udf(spark, matcher.matches, _MATCHES_SCHEMA, text_col)
            )
            shard_matches.append(
                materialise(
                    documents.select(
                        xxhash64(sanitise_text(text_col)).alias("text_hash"), matches
                    )
                )
            )
        with_item_ids = reduce(DataFrame.union, shard_matches).join(
            broadcast_if_small(items.select("item", "item_id")), "item"
        )
        leak = struct("item_id", "start", "n_words", "hamming", "similarity")
        return stage(with_item_ids.select("text_hash", leak.alias("leak")))


def _word_hashes(texts: pa.Array) -> pa.Array:
    return split_alphanumeric_words(texts).hashes().to_binary()


def _item_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = hash_shingles(
            RaggedArray.from_binary(chunk["text"], np.uint64), width, keep_short=True
        ).distinct()
        yield pa.record_batch(
            {
                "item": chunk["item"].take(shingle_sets.owners),
                "shingle": shingle_sets.values.view(np.int64),
            }
        )


class _ShardMatcher:
    """Matches texts against one benchmark shard. Items shorter than a shingle use their word count as the width."""

    def __init__(self, items: pa.Table, counts: pa.Table, config: LeakSearchConfig):
        words = RaggedArray.from_binary(items["words"], np.uint64)
        item_keys = items["item"].to_numpy()
        item_counts = pd.Series(
            counts["count"].to_numpy(), counts["shingle"].to_numpy().view(np.uint64)
        )
        widths = np.minimum(words.sizes, config.shingle_words)
        rows_by_width = {
            width: np.flatnonzero(widths == width)
            for width in np.unique(widths).tolist()
        }
        self._groups = [
            _ItemGroup(item_keys[rows], words.take(rows), width, item_counts, config)
            for width, rows in rows_by_width.items()
        ]

    def matches(self, texts: pa.Array) -> pa.ListArray:
        words = split_alphanumeric_words(texts).hashes()
        sorted_matches = sorted(
            match for group in self._groups for match in group.best_windows(words)
        )
        columns = np.array(sorted_matches, [("text", np.int64), *_MATCH_FIELDS.items()])
        bounds = np.searchsorted(columns["text"], np.arange(len(texts) + 1))
        return to_list_array(
            to_struct_array(**{name: columns[name].copy() for name in _MATCH_FIELDS}),
            bounds,
        )


class _ItemGroup:
    """Benchmark items that share a shingle width, with one Hamming index per item length."""

    def __init__(
        self,
        item_keys: np.ndarray,
        words: RaggedArray,
        width: int,
        item_counts: pd.Series,
        config: LeakSearchConfig,
    ):
        self._numbers = item_keys
        self._width = width
        self._threshold = config.threshold
        hashes = hash_shingles(words, width)
        codes, vocabulary = pd.factorize(hashes.values)
        self._known = pd.Index(vocabulary)
        self._items = hashes.with_values(codes)
        # The last weight is for code -1, an out-of-vocabulary shingle.
        counts = np.append(item_counts.reindex(vocabulary, fill_value=1).to_numpy(), 1)
        self._weights = np.maximum(FULL_WEIGHT // counts, 1).astype(np.int8)
        self._item_weights = row_sums(
            self._weights[codes].astype(np.int64), hashes.bounds
        )
        self._sizes_with = RaggedArray.grouped(
            np.repeat(hashes.sizes, hashes.sizes), codes, len(vocabulary)
        ).distinct()

        weights = self._weights[codes]
        starts = hashes.bounds[:-1]
        ends = hashes.bounds[1:]
        fingerprints = np.concatenate(
            [
                compute_fingerprints(hashes.values, weights, *batch)
                for batch in _batch_windows(starts, ends)
            ]
        )
        rows_by_size = {
            size: np.flatnonzero(hashes.sizes == size)
            for size in np.unique(hashes.sizes).tolist()
        }
        self._indexes = {
            size: (rows, HammingIndex(fingerprints[rows], config.radius, config.blocks))
            for size, rows in rows_by_size.items()
        }

    def best_windows(self, words: RaggedArray) -> list[tuple]:
        """Return the best window for each matching text and item, as the text index followed by ``_MATCH_FIELDS``."""
        hashes = hash_shingles(words, self._width)
        codes = self._known.get_indexer(hashes.values)
        best_by_pair = {}
        for hamming, start, end, item_idx in sorted(self._candidates(hashes, codes)):
            text_idx = int(np.searchsorted(hashes.bounds, start, "right")) - 1
            current_best = best_by_pair.get(
                (text_idx, item_idx), (self._threshold, -np.inf)
            )
            if current_best[0] < 1 or not hamming:
                window = (
                    self._similarity(codes[start:end], item_idx),
                    -start,
                    end - start,
                    hamming,
                )
                if window > current_best:
                    best_by_pair[text_idx, item_idx] = window
        return [
            (
                text_idx,
                self._numbers[item_idx],
                -neg_start - hashes.bounds[text_idx],
                size + self._width - 1,
                hamming,
                similarity,
            )
            for (text_idx, item_idx), (
                similarity,
                neg_start,
                size,
                hamming,
            ) in best_by_pair.items()
        ]

    def _candidates(
        self, hashes: RaggedArray, codes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (distance, start, end, item index) for each window and item within the Hamming radius."""
        weights = self._weights[codes]
        hits = np.flatnonzero(codes >= 0)
        sizes = self._sizes_with.take(codes[hits])
        cumulative_weights = sizes_to_bounds(weights)
        hits = np.repeat(hits, sizes.sizes)
        for size in np.unique(sizes.values).tolist():
            item_rows, index = self._indexes[size]
            for starts, ends in _batch_windows(
                *self._windows(
                    hits[sizes.values == size], size, hashes.bounds, cumulative_weights
                )
            ):
                windows, items, distances = index.within(
                    compute_fingerprints(hashes.values, weights, starts, ends)
                )
                yield from zip(
                    *(
                        x.tolist()
                        for x in (
                            distances,
                            starts[windows],
                            ends[windows],
                            item_rows[items],
                        )
                    )
                )

    def _windows(
        self,
        hits: np.ndarray,
        size: int,
        bounds: np.ndarray,
        cumulative_weights: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the starts and ends of windows of ``size`` where the weight share of ``hits`` meets the threshold."""
        text_indices = np.searchsorted(bounds, hits, "right") - 1
        text_starts = bounds[text_indices]
        text_ends = bounds[text_indices + 1]
        first_starts = np.maximum.reduce(
            [hits - size + 1, text_starts, np.append(0, hits[:-1] + 1)]
        )
        counts = np.maximum(
            np.minimum(hits, np.maximum(text_ends - size, text_starts))
            - first_starts
            + 1,
            0,
        )
        starts = concat_ranges(first_starts, counts)
        ends = np.minimum(starts + size, np.repeat(text_ends, counts))
        cumulative_hit_weights = sizes_to_bounds(
            cumulative_weights[hits + 1] - cumulative_weights[hits]
        )
        matched_weights = (
            cumulative_hit_weights[np.searchsorted(hits, ends)]
            - cumulative_hit_weights[np.searchsorted(hits, starts)]
        )
        meets_threshold = (
            matched_weights / (cumulative_weights[ends] - cumulative_weights[starts])
            >= self._threshold
        )
        return starts[meets_threshold], ends[meets_threshold]

    def _similarity(self, window_codes: np.ndarray, item_idx: int) -> float:
        """Return the weighted Jaccard similarity between the shingle multisets of a window and an item."""
        item_codes = self._items.values[
            self._items.bounds[item_idx] : self._items.bounds[item_idx + 1]
        ]
        intersection_weight = self._weights[
            list(
                (
                    Counter(window_codes.tolist()) & Counter(item_codes.tolist())
                ).elements()
            )
        ].sum()
        return intersection_weight / (
            self._weights[window_codes].sum()
            + self._item_weights[item_idx]
            - intersection_weight
        )


def _batch_windows(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split windows, given in ascending order, into batches bounded by both window count and shingles covered."""
    cumulative_shingles = np.cumsum(ends - np.maximum(starts, np.append(0, ends)[:-1]))
    split_indices = (
        np.flatnonzero(
            np.diff(
                cumulative_shingles // _SHINGLES_PER_BATCH
                + np.arange(len(starts)) // _WINDOWS_PER_BATCH
            )
        )
        + 1
    )
    return (
        zip(np.split(starts, split_indices), np.split(ends, split_indices))
        if len(starts)
        else iter(())
    )
