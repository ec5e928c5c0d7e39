"""Training samples whose size in bytes is known before they are collected to the driver."""

import ctypes
import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2, octet_length, xxhash64

from lotlake.llm.texts import iter_chunks, hash_shingles, split_on_whitespace

MAX_LABELS = 500
MAX_NEAR_DUPLICATES = 3

_BUCKETS_PER_DOUBLING = 16
_MAX_BUCKETS = 64 * _BUCKETS_PER_DOUBLING
_ROW_OVERHEAD_BYTES = 64
_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 3


class Sample(NamedTuple):
    """Distinct ``label`` and ``text`` rows in a deterministic order, with the sampling fraction for each label."""

    rows: pa.Table
    shares: dict[object, float]


@contextmanager
def releasing_memory() -> Iterator[None]:
    """On exit, return memory freed by Arrow and NumPy to the OS. Their allocators would retain it across later jobs."""
    try:
        yield
    finally:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)


@releasing_memory()
def labelled_sample(examples: DataFrame, max_bytes: int) -> Sample:
    """Collect at most ``max_bytes`` of whole texts, with an equal budget per ``label``. Both columns must be non-null.

    Rows are hashed by text into buckets of geometrically increasing size. One pass measures the buckets, and a second
    collects those that fit, smallest first. The sample is therefore independent of partitioning and row order, and an
    oversized or heavily duplicated text only excludes its own bucket.
    """
    text_hash = F.abs(xxhash64("text").cast("double")) + 1
    bucketed = examples.select(
        "label", "text", floor(log2(text_hash) * _BUCKETS_PER_DOUBLING).alias("lot")
    )
    bucket_stats = bucketed.groupBy("label", "lot").agg(
        count("*"), F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
    )
    buckets = (
        bucket_stats.withColumn("key", xxhash64("label", "lot"))
        .orderBy("lot")
        .take(MAX_LABELS * _MAX_BUCKETS + 1)
    )
    labels = {bucket.label for bucket in buckets}
    if len(labels) > MAX_LABELS:
        raise ValueError(f"expected at most {MAX_LABELS} different labels")

    selected_keys = []
    used_bytes = Counter()
    sampled_counts = Counter()
    total_counts = Counter()
    for label, _, row_count, size_bytes, key in buckets:
        total_counts[label] += row_count
        if used_bytes[label] + size_bytes <= max_bytes / len(labels):
            selected_keys.append(key)
            used_bytes[label] += size_bytes
            sampled_counts[label] += row_count
    rows = (
        bucketed.where(xxhash64("label", "lot").isin(selected_keys))
        .select("label", "text")
        .distinct()
    )
    with releasing_memory():
        sorted_rows = rows.toArrow().sort_by(
            [("label", "ascending"), ("text", "ascending")]
        )
    return Sample(
        _limit_near_duplicates(sorted_rows),
        {
            label: sampled_counts[label] / total_counts[label]
            for label in sampled_counts
        },
    )


def _limit_near_duplicates(rows: pa.Table) -> pa.Table:
    """Cap near duplicates, detected by a bottom-k sketch of shingle hashes, so a model does not memorise them."""
    shingle_counts, keep_mask = Counter(), []
    for chunk in iter_chunks(rows.to_batches()):
        sets = hash_shingles(
            split_on_whitespace(chunk["text"]).hashes(), _SHINGLE_WORDS
        ).distinct()
        for label, hashes in zip(chunk["label"].to_pylist(), sets):
            sketch = [(label, value) for value in hashes[:_SKETCH_SHINGLES].tolist()]
            keep_mask.append(
                sum(shingle_counts[value] >= MAX_NEAR_DUPLICATES for value in sketch)
                * 2
                < _SKETCH_SHINGLES
            )
            shingle_counts.update(sketch)
    return rows.filter(np.array(keep_mask, bool))
