"""Word shingle sets for documents, with a lossless prefilter for those that cannot be similar to any other.

A set of ``n`` shingles needs an overlap of ``ceil(threshold * n)`` to match, so it can be pruned if too many of its
shingles are private (occur in no other text) to reach that overlap. For most documents, a fixed slice of the hash
range holds enough private shingles to show this. Only that slice is shuffled, at 32 bits per shingle. A hash collision
makes a shingle look shared, which can cause false positives but never false negatives.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, xxhash64

from lotlake.llm.arrays import RaggedArray, mix64, rebatch, row_sums, count_by_key
from lotlake.llm.texts import iter_chunks, hash_shingles, split_on_whitespace
from lotlake.operators.joins import broadcast_if_small

SHINGLES_PER_GROUP = 1 << 20

_TEXT_BYTES_PER_SHINGLE = 6
_MULTIPLE_OWNERS = 0
_PARTIAL_COUNT_SCHEMA = "group long, owners binary, counts binary"


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles that sets of these sizes must share to reach the similarity threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def group_count(df: DataFrame, total_shingles: int) -> int:
    """Return the number of hash groups needed for each group to fit in a task and for all cores to be used."""
    return max(
        -(-total_shingles // SHINGLES_PER_GROUP),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def pack_by_group(group_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``group`` with each column's values packed as binary, which is cheaper to shuffle than rows."""
    codes, groups = pd.factorize(group_ids)
    row_indices = RaggedArray.grouped(np.arange(len(codes)), codes, len(groups))
    packed = {
        name: row_indices.with_values(values[row_indices.values]).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch({"group": groups.astype(np.int64), **packed})


def build_filtered_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the set ``size``, set fingerprint ``node`` and ``shingles`` for each row of ``key`` and ``text``.

    ``shingles`` holds the sorted hashes, or is empty if the prefilter rules out a match with any different text.
    ``node`` is null for an empty set.
    """
    hashed_texts = texts.withColumn("owner", xxhash64("text"))
    sample_fraction = min(2 * (1 - threshold), 1)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_groups = group_count(
        texts, int(text_bytes * sample_fraction / _TEXT_BYTES_PER_SHINGLE)
    )
    shingle_owners = hashed_texts.select("owner", "text").mapInArrow(
        partial(
            _emit_shingle_owners, width, int(sample_fraction * (2**64 - 1)), num_groups
        ),
        "group long, shingles binary, owners binary",
    )
    partial_counts = shingle_owners.groupBy("group").applyInArrow(
        lambda group: _count_private_shingles(num_groups, group), _PARTIAL_COUNT_SCHEMA
    )
    private_counts = partial_counts.groupBy("group").applyInArrow(
        _sum_private_counts, "owner long, private long"
    )
    texts_with_counts = hashed_texts.join(
        broadcast_if_small(private_counts), "owner", "left"
    )
    return texts_with_counts.select(
        "key", "text", coalesce("private", lit(0)).alias("private")
    ).mapInArrow(
        partial(_fingerprint_and_filter, width, threshold),
        f"key {texts.schema['key'].dataType.simpleString()}, size long, node long, shingles binary",
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    return hash_shingles(
        split_on_whitespace(texts).hashes(), width, keep_short=True
    ).distinct()


def _resolve_shingle_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles and map each to the only text containing it, or to ``_MULTIPLE_OWNERS``."""
    codes, unique_hashes = pd.factorize(hashes)
    resolved_owners = np.empty(len(unique_hashes), np.int64)
    resolved_owners[codes] = owners
    resolved_owners[codes[owners != resolved_owners[codes]]] = _MULTIPLE_OWNERS
    return unique_hashes, resolved_owners


def _emit_shingle_owners(
    width: int, max_hash: int, num_groups: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sample_shingles(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_shingles(
            split_on_whitespace(chunk["text"]).hashes(), width, keep_short=True
        )
        sampled = hashes.where(hashes.values <= max_hash)
        return sampled.values, np.repeat(chunk["owner"].to_numpy(), sampled.sizes)

    for shingle_batch in rebatch(
        map(sample_shingles, iter_chunks(batches)), SHINGLES_PER_GROUP
    ):
        hashes, owners = _resolve_shingle_owners(*shingle_batch)
        yield pack_by_group(
            (hashes >> 32) % num_groups,
            shingles=hashes.astype(np.uint32),
            owners=owners,
        )


def _count_private_shingles(num_groups: int, shingle_owners: pa.Table) -> pa.Table:
    """Count the shingles unique to each text within one hash group, and pack the counts by text hash."""
    hashes = RaggedArray.from_binary(shingle_owners["shingles"], np.uint32)
    owners = RaggedArray.from_binary(shingle_owners["owners"], np.int64)
    _, resolved_owners = _resolve_shingle_owners(hashes.values, owners.values)
    text_hashes, counts = count_by_key(
        resolved_owners[resolved_owners != _MULTIPLE_OWNERS]
    )
    return pa.table(
        pack_by_group(
            text_hashes % num_groups, owners=text_hashes, counts=counts.astype(np.int32)
        )
    )


def _sum_private_counts(partial_counts: pa.Table) -> pa.Table:
    owners = RaggedArray.from_binary(partial_counts["owners"], np.int64)
    counts = RaggedArray.from_binary(partial_counts["counts"], np.int32)
    return pa.table(
        list(count_by_key(owners.values, counts.values)), ["owner", "private"]
    )


def _fingerprint_and_filter(
    width: int, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = _build_shingle_sets(chunk["text"], width)
        is_candidate = sets.sizes - chunk["private"].to_numpy() >= min_overlap(
            sets.sizes, threshold
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": sets.sizes,
                "node": pa.array(
                    row_sums(mix64(sets.values), sets.bounds).view(np.int64),
                    mask=sets.sizes == 0,
                ),
                "shingles": sets.where(np.repeat(is_candidate, sets.sizes)).to_binary(),
            }
        )
