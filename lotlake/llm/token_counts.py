"""Exact token counts without a shuffle, using a two-tier pre-token cache.

The first tier is a broadcast table of the lengths of frequent pre-tokens. The second is a per-worker cache that falls
back to the tokenizer on a miss. Caching affects only performance, never the counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotlake.llm.arrays import row_sums, to_struct_array
from lotlake.llm.pretokens import TokenizerFile, worker_encoder
from lotlake.llm.texts import iter_chunks, sanitise_text, with_text_columns
from lotlake.session import ship_package

TABLE_SLOTS = 1 << 19
CANDIDATES_PER_DOCUMENT = 128

_SLOT_MASK = TABLE_SLOTS - 1


class TokenLengthCache:
    """A 4 MiB direct-mapped hash table. The slot index implies a key's low bits, so those bits store length + 1."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        """Build the table from ``keys`` sorted by descending frequency. On a collision, the earlier key is kept."""
        fits_in_slot = lengths < _SLOT_MASK
        keys = keys[fits_in_slot].view(np.int64)
        lengths = lengths[fits_in_slot]
        slots, first_indices = np.unique(keys & _SLOT_MASK, return_index=True)
        self._entries = np.zeros(TABLE_SLOTS, np.int64)
        self._entries[slots] = (keys[first_indices] & ~_SLOT_MASK) | (
            lengths[first_indices] + 1
        )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the cached length for each key, or -1 on a cache miss."""
        keys = keys.view(np.int64)
        entries = self._entries[keys & _SLOT_MASK]
        return np.where((entries ^ keys) & ~_SLOT_MASK, 0, entries & _SLOT_MASK) - 1


def build_token_length_cache(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    sample_size: int = 8192,
    text: str = "text",
) -> TokenLengthCache:
    """Build the first-tier cache from about ``sample_size`` documents. It can be reused for any similar corpus.

    Tasks emit their most frequent pre-tokens as candidates, at most ``CANDIDATES_PER_DOCUMENT`` per sampled document.
    """
    ship_package(documents.sparkSession)
    fraction = min(1.0, sample_size / max(documents.count(), 1))
    sample_df = (
        documents.select(text)
        .sample(fraction, seed=0)
        .select(sanitise_text(text).alias("text"))
    )
    candidates = sample_df.mapInArrow(
        partial(_find_frequent_pretokens, tokenizer), "key long, length int, n long"
    ).toArrow()
    ranked = (
        candidates.group_by(["key", "length"])
        .aggregate([("n", "sum")])
        .sort_by([("n_sum", "descending")])
    )
    return TokenLengthCache(ranked["key"].to_numpy(), ranked["length"].to_numpy())


def with_token_counts(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    table: TokenLengthCache | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text when encoded without adding special tokens.

    A special-token string inside a text counts as one token. Null and empty texts have zero tokens. All rows,
    including duplicates, and all columns are preserved, except that an existing ``n_tokens`` is overwritten.
    Empty input produces empty output.
    """
    table = table or build_token_length_cache(documents, tokenizer, text=text)
    return with_text_columns(
        documents, partial(_count_tokens, tokenizer, table), "n_tokens long", text
    )


def _find_frequent_pretokens(
    tokenizer: TokenizerFile, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        encoder = worker_encoder(tokenizer)
        pretokens = encoder.pretokens(chunk["text"])
        keys = pretokens.hashes().values
        unique_keys, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        top_indices = np.argsort(-counts)[: CANDIDATES_PER_DOCUMENT * len(chunk)]
        lengths = encoder.lengths(pretokens, keys, first_indices[top_indices])
        yield pa.record_batch(
            {
                "key": unique_keys[top_indices].view(np.int64),
                "length": lengths,
                "n": counts[top_indices],
            }
        )


def _count_tokens(
    tokenizer: TokenizerFile, table: TokenLengthCache, texts: pa.Array
) -> pa.StructArray:
    encoder = worker_encoder(tokenizer)
    pretokens = encoder.pretokens(texts)
    keys = pretokens.hashes().values
    lengths = table.lookup(keys)
    cache_misses = np.flatnonzero(lengths < 0)
    lengths[cache_misses] = encoder.lengths(pretokens, keys, cache_misses)
    return to_struct_array(n_tokens=row_sums(lengths, pretokens.bounds))
