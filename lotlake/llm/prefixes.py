"""Adaptive prefix filtering for shingle sets (Wang, Li and Feng, 2012).

Shingles are sorted by ascending frequency. If two sets overlap in at least ``o`` shingles, the first ``m`` of those
are among the first ``size - o + m`` of each set. A set can therefore extend its prefix by ``m - 1`` and require ``m``
matches. Each set uses the ``m`` that minimises the estimated cost of reading postings and verifying candidates.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from lotlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    row_sums,
    count_by_key,
)
from lotlake.llm.shingle_sets import group_count, min_overlap, pack_by_group

MAX_MATCHES = 8

# Cost model: when verifying a pair, this many shingles of a set cost about as much as joining one posting.
SHINGLES_PER_POSTING = 16

POSTING_SCHEMA = "token long, node long, size long, shared long, rank long, matches long, oddity long"
_COUNT_SCHEMA = "group long, tokens binary, counts binary, batch long"


def build_prefix_postings(
    sets: DataFrame, total_shingles: int, threshold: Fraction
) -> DataFrame:
    """Return one posting per prefix ``token`` that also occurs in another set. ``sets`` must be deduplicated.

    ``node`` identifies the set, ``size`` is its shingle count, ``shared`` counts its shingles that occur in other
    sets, and ``matches`` is the required number of prefix matches. ``rank`` is the token's position in the set's
    frequency order. ``oddity`` is a rarity score, lowest for sets made up of the most common shingles.

    Frequencies are exact. Counts are pre-aggregated per batch, so even a very common shingle is shuffled only once
    per batch, and no set is exploded into rows.
    """
    num_groups = group_count(sets, total_shingles)
    batches = sets.select(
        pmod("node", lit(num_groups)).alias("batch"), "node", "shingles"
    ).groupBy("batch")
    counts = batches.applyInArrow(
        lambda batch: _count_shingles(num_groups, batch), _COUNT_SCHEMA
    )
    totals = counts.groupBy("group").applyInArrow(
        _sum_shingle_counts, "group long, tokens binary, frequencies binary"
    )
    return batches.cogroup(totals.groupBy("group")).applyInArrow(
        partial(_build_batch_postings, threshold), POSTING_SCHEMA
    )


def choose_required_matches(
    frequencies: RaggedArray, threshold: Fraction
) -> np.ndarray:
    """Choose the required number of prefix matches for each set, given its shingle frequencies in ascending order.

    Costs are estimated for the prefix used against a set of equal size, since large clusters consist of such sets.
    Each candidate accounts for ``m`` of the postings matched by that prefix, which bounds the number to verify.
    """
    sizes = frequencies.sizes[:, None]
    starts = frequencies.bounds[:-1, None]
    overlap = min_overlap(sizes, 2 * threshold / (1 + threshold))
    matches = np.minimum(np.arange(1, MAX_MATCHES + 1), min_overlap(sizes, threshold))
    cumulative_postings = sizes_to_bounds(frequencies.values - 1)
    postings = (
        cumulative_postings[starts + sizes - overlap + matches]
        - cumulative_postings[starts]
    )
    return 1 + np.argmin(
        postings + postings // matches * sizes / SHINGLES_PER_POSTING, axis=1
    )


def _count_shingles(num_groups: int, sets: pa.Table) -> pa.Table:
    tokens, counts = count_by_key(
        RaggedArray.from_binary(sets["shingles"], np.uint64).values
    )
    packed = pa.table(
        pack_by_group(
            tokens % num_groups, tokens=tokens, counts=counts.astype(np.int32)
        )
    )
    return packed.append_column("batch", pa.repeat(sets["batch"][0], len(packed)))


def _sum_shingle_counts(counts: pa.Table) -> pa.Table:
    """Return the global frequencies of shingles that occur more than once, grouped by source batch."""
    tokens = RaggedArray.from_binary(counts["tokens"], np.uint64)
    codes, _ = pd.factorize(tokens.values)
    frequencies = np.bincount(
        codes, RaggedArray.from_binary(counts["counts"], np.int32).values
    ).astype(np.int64)[codes]
    batch_ids = np.repeat(counts["batch"].to_numpy(), tokens.sizes)
    is_shared = frequencies > 1
    return pa.table(
        pack_by_group(
            batch_ids[is_shared],
            tokens=tokens.values[is_shared],
            frequencies=frequencies[is_shared],
        )
    )


def _build_batch_postings(
    threshold: Fraction, batch: pa.Table, totals: pa.Table
) -> pa.Table:
    sets = RaggedArray.from_binary(batch["shingles"], np.uint64)
    nodes = batch["node"].to_numpy()
    token_indices = pd.Index(
        RaggedArray.from_binary(totals["tokens"], np.uint64).values
    ).get_indexer(sets.values)
    frequencies = np.append(
        RaggedArray.from_binary(totals["frequencies"], np.int64).values, 1
    )[token_indices]
    order = np.lexsort(
        (frequencies, sets.owners)
    )  # stable, so equal frequencies stay in hash order
    frequencies = frequencies[order]

    matches = choose_required_matches(sets.with_values(frequencies), threshold)
    overlap = min_overlap(sets.sizes, threshold)
    shared_counts = row_sums(frequencies > 1, sets.bounds)
    posting_counts = np.where(
        shared_counts >= overlap, shared_counts - overlap + matches, 0
    )
    set_indices = np.repeat(np.arange(len(sets)), posting_counts)
    ranks = concat_ranges(sets.sizes - shared_counts, posting_counts)
    rarity = (row_sums(1 / frequencies, sets.bounds) / sets.sizes).astype(np.float32)
    rarity_keys = rarity.view(np.int32).astype(np.int64) << 32 | nodes & 0xFFFFFFFF
    return pa.table(
        {
            "token": sets.values[order[sets.bounds[set_indices] + ranks]].view(
                np.int64
            ),
            "node": nodes[set_indices],
            "size": sets.sizes[set_indices],
            "shared": shared_counts[set_indices],
            "rank": ranks,
            "matches": matches[set_indices],
            "oddity": rarity_keys[set_indices],
        }
    )
