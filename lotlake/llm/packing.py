"""Concatenate-and-chunk sequence packing: join all documents into one token stream and split it at a fixed length.

The first pass tokenises and records each document's offset within its partition. Prefix sums over the partition
totals convert that to a global offset, which the second pass uses to split documents. Token ids are never shuffled.
The first pass is materialised so that a task retry cannot change offsets that other tasks depend on.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from lotlake.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges
from lotlake.llm.pretokens import TokenizerFile, worker_encoder
from lotlake.llm.texts import chunk_slices, iter_chunks, sanitise_text
from lotlake.session import ship_package, stage

ID_TYPE = np.dtype("<u4")
SEQUENCE_LENGTH = 2048


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of a document within one sequence).

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. Each piece covers
    ``length`` tokens from ``start`` and is placed in ``sequence_id`` at ``offset``; ``ids`` holds them as
    little-endian 32-bit integers. Input order is preserved, and every sequence except the last is full.

    A null or empty text encodes to just ``end_id``, and a long text spans several sequences. Every row is packed, even
    if its ``key`` is null or duplicated. Other columns are ignored. Empty input produces no pieces.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(col(key).alias("key"), sanitise_text(text).alias("text"))
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    storage_dtype = np.min_scalar_type(
        max(end_id, *tokenizer.load().get_vocab().values())
    )

    tokenise = partial(
        _tokenise, spark.sparkContext.broadcast(tokenizer), end_id, storage_dtype
    )
    tokenised = stage(
        texts.mapInArrow(
            tokenise, f"{key_ddl}, part int, before long, doc_tokens long, ids binary"
        )
    )
    split_documents = partial(
        _cut,
        spark.sparkContext.broadcast(_partition_offsets(tokenised)),
        sequence_length,
        storage_dtype,
    )
    schema = f"{key_ddl}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return tokenised.mapInArrow(split_documents, schema).withColumnRenamed("key", key)


def assemble_sequences(
    pieces: DataFrame,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
) -> DataFrame:
    """Assemble the pieces from ``pack_documents`` into one row per ``sequence_id``, ready for a data loader.

    ``ids`` is padded to ``sequence_length``, unless the unpadded length ``n_tokens`` is already a power of two.
    ``boundaries`` lists the pieces in order, for attention masks and position ids.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", key, "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int"))
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, padding).alias("ids"),
        boundaries.alias("boundaries"),
    )


def _tokenise(
    tokenizer: Broadcast,
    end_id: int,
    storage_dtype: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for chunk in iter_chunks(batches):
        ids = worker_encoder(tokenizer.value).ids(chunk["text"])
        ids_with_eos = RaggedArray(
            np.insert(ids.values.astype(storage_dtype), ids.bounds[1:], end_id),
            sizes_to_bounds(ids.sizes + 1),
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "part": np.full(len(chunk), partition_id, np.int32),
                "before": token_offset + ids_with_eos.bounds[:-1],
                "doc_tokens": ids_with_eos.sizes,
                "ids": ids_with_eos.to_binary(),
            }
        )
        token_offset += len(ids_with_eos.values)


def _partition_offsets(tokenised: DataFrame) -> np.ndarray:
    """Return each partition's start offset in the token stream. The result takes eight bytes per partition."""
    totals = (
        tokenised.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).toArrow()
    )
    partition_ids = totals["part"].to_numpy()
    sizes = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    sizes[partition_ids] = totals["tokens"].to_numpy()
    return sizes_to_bounds(sizes)


def _cut(
    partition_offsets: Broadcast,
    sequence_length: int,
    storage_dtype: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["ids"])
    ):
        ids = RaggedArray.from_binary(chunk["ids"], storage_dtype)
        doc_starts = (
            partition_offsets.value[chunk["part"].to_numpy()]
            + chunk["before"].to_numpy()
        )
        doc_ends = doc_starts + ids.sizes
        piece_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
        sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "doc_tokens": ids.sizes[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": RaggedArray(
                    ids.values.astype(ID_TYPE), sizes_to_bounds(lengths)
                ).to_binary(),
            }
        )
