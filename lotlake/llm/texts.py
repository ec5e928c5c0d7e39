"""Executor-side text tokenization, hashing and shingling on NumPy arrays, in chunks of about one megabyte.

Words and shingles are represented by 64-bit hashes. Task memory scales with the longest text, not the partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from lotlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    row_sums,
)
from lotlake.session import ship_package

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def chunk_slices(column: pa.Array) -> Iterator[slice]:
    """Yield row slices that split a column into chunks of at most ``CHUNK_ROWS`` and about ``CHUNK_BYTES`` each."""
    bounds = sizes_to_bounds(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(column):
        end = min(
            int(np.searchsorted(bounds, bounds[start] + CHUNK_BYTES)),
            start + CHUNK_ROWS,
            len(column),
        )
        yield slice(start, end)
        start = end


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: StructType | str,
    text: str,
) -> Column:
    """Apply ``function`` to the column ``text`` in chunks. The function is broadcast with any model it references."""
    ship_package(spark)
    broadcast_function = spark.sparkContext.broadcast(function)

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_function.value(texts[row_slice])
                for row_slice in chunk_slices(texts)
            ]
        )

    return apply_in_chunks(sanitise_text(text))


def with_text_columns(
    documents: DataFrame,
    function: Callable[[pa.Array], pa.StructArray],
    schema_ddl: str,
    text: str,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl``, computing them from each text with ``function``."""
    schema = StructType.fromDDL(schema_ddl)
    result = apply_text_udf(documents.sparkSession, function, schema, text)
    return documents.withColumns({name: result[name] for name in schema.names})


@dataclass(frozen=True)
class Spans:
    """Byte ranges within texts, such as words. Text ``i`` has the spans at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_bytes(self.data, self.starts, self.lengths), self.bounds
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        lengths = self.lengths[indices]
        return (
            RaggedArray(
                self.data[concat_ranges(self.starts[indices], lengths)],
                sizes_to_bounds(lengths),
            )
            .to_binary()
            .cast(pa.string())
        )


class Texts(RaggedArray):
    """A ragged array of UTF-8 bytes with one row per text."""

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        return cls.from_binary(column, np.uint8)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return the character class of each byte, calling ``classify`` once per distinct character."""
        ascii_table = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        classes = np.frombuffer(bytearray(self.values).translate(ascii_table), np.uint8)
        non_ascii_indices = np.flatnonzero(self.values >= 0x80)
        codes, code_points = pd.factorize(
            np.frombuffer(
                self.values[non_ascii_indices].tobytes().decode().encode("utf-32-le"),
                "<u4",
            )
        )
        characters = [chr(code_point) for code_point in code_points.tolist()]
        widths = np.array(
            [len(character.encode()) for character in characters], np.int64
        )
        classes[non_ascii_indices] = np.repeat(
            np.array(list(map(classify, characters)), np.uint8)[codes], widths[codes]
        )
        return classes

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes in each text where ``mask`` is true."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        inclusive_ends = np.flatnonzero(mask & ~continues_run[1:])
        return Spans(
            self.values,
            starts,
            inclusive_ends - starts + 1,
            np.searchsorted(starts, self.bounds),
        )

    def cut(self, start_mask: np.ndarray) -> Spans:
        """Split each text into contiguous spans, starting a new one at each byte where ``start_mask`` is true."""
        is_boundary = np.append(start_mask, True)
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            self.values,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, self.bounds),
        )


def split_on_whitespace(column: pa.Array) -> Spans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    texts = Texts.of(column)
    data = texts.values
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return texts.with_values(data + is_upper * np.uint8(32)).runs(~is_whitespace)


def split_alphanumeric_words(column: pa.Array) -> Spans:
    """Lowercase each text and extract runs of Unicode letters and digits."""
    texts = Texts.of(pc.utf8_lower(column))
    return texts.runs(texts.classes(str.isalnum).view(bool))


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte ranges of ``data``, reading eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(
        blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    multi_block_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[multi_block_spans] - 1) // 8
    span_indices = np.repeat(multi_block_spans, tail_counts)
    offsets = concat_ranges(1, tail_counts) * 8
    tail_blocks = (
        blocks[starts[span_indices] + offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[multi_block_spans] += row_sums(
        mix64(mix64(tail_blocks) + offsets.astype(np.uint64)),
        sizes_to_bounds(tail_counts),
    )
    return mix64(hashes)


def hash_shingles(
    words: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """Hash each shingle of ``width`` consecutive word hashes.

    With ``keep_short``, a non-empty row with fewer than ``width`` words produces a single shingle.
    """
    counts = np.maximum(words.sizes - width + 1, (words.sizes > 0) & keep_short)
    pad_positions = np.repeat(words.bounds[1:], width - 1)
    padded = np.insert(words.values, pad_positions, 0)
    hashes = np.zeros(len(padded), np.uint64)
    for offset in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes[: len(padded) - offset] += padded[offset:]
    row_starts = words.bounds[:-1] + np.arange(len(words)) * (width - 1)
    return RaggedArray(
        mix64(hashes[concat_ranges(row_starts, counts)]), sizes_to_bounds(counts)
    )
