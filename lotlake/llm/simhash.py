"""SimHash fingerprints (Charikar, 2002) and multi-index hashing search (Norouzi, Punjani and Fleet, 2012)."""

from functools import cache
from itertools import combinations, pairwise

import numpy as np

from lotlake.llm.arrays import concat_ranges

BITS = 64


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of weighted ``hashes``.

    Windows may overlap, but ``starts`` and ``ends`` must be in ascending order. Weights are integers, so the
    cumulative sums are exact and identical windows get identical fingerprints.
    """
    disjoint_starts = np.maximum(starts, np.append(0, ends[:-1]))
    covered_indices = concat_ranges(disjoint_starts, ends - disjoint_starts)
    signs = (
        np.unpackbits(hashes[covered_indices].view(np.uint8))
        .reshape(-1, BITS)
        .view(np.int8)
        * 2
        - 1
    )
    prefix_sums = np.zeros((len(covered_indices) + 1, BITS), np.int32)
    np.cumsum(signs * weights[covered_indices, None], axis=0, out=prefix_sums[1:])
    offsets = np.searchsorted(covered_indices, starts)
    return np.packbits(
        prefix_sums[offsets + ends - starts] > prefix_sums[offsets]
    ).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into ``num_blocks`` blocks, each with its own sorted table. Two fingerprints within the
    radius differ by at most ``radius // num_blocks`` bits in at least one block, so probing all such variants
    produces no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, num_blocks: int):
        self._stored = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(
            BITS * block // num_blocks for block in range(num_blocks + 1)
        ):
            values = _extract_bits(fingerprints, low, high)
            order = np.argsort(values)
            self._tables.append((low, high, values[order], order))

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored index and Hamming distance of each distinct pair within the radius."""
        pairs = []
        for low, high, values, order in self._tables:
            masks = _bit_flip_masks(high - low, self._radius // len(self._tables))
            probes = (_extract_bits(queries, low, high)[:, None] ^ masks).ravel()
            starts = np.searchsorted(values, probes)
            counts = np.searchsorted(values, probes, "right") - starts
            query_indices = np.repeat(np.arange(len(probes)), counts) // len(masks)
            stored_indices = order[concat_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(queries[query_indices] ^ self._stored[stored_indices])
                <= self._radius
            )
            pairs.append(
                query_indices[within_radius] * len(self._stored)
                + stored_indices[within_radius]
            )
        query_indices, stored_indices = np.divmod(
            np.unique(np.concatenate(pairs)), max(len(self._stored), 1)
        )
        return (
            query_indices,
            stored_indices,
            np.bitwise_count(queries[query_indices] ^ self._stored[stored_indices]),
        )


def _extract_bits(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >> low) & ((1 << (high - low)) - 1)


@cache
def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
