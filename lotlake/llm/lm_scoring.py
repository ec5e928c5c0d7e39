"""Score documents with a log-bilinear language model trained on the whole corpus.

Texts are tokenised on ASCII whitespace, with A to Z lowercased and an end token appended. The network predicts
symbols: each frequent token has a dedicated symbol, and all others are hashed into ``RARE_SYMBOLS`` buckets by their
first two bytes. A bucket's probability is split among its tokens in proportion to their add-one smoothed counts, so
probabilities sum to one over a vocabulary of any size, including one out-of-vocabulary token per bucket.
"""

import copy
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from lotlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    to_list_array,
    rebatch,
    row_sums,
    to_struct_array,
    count_by_key,
)
from lotlake.llm.log_bilinear import LogBilinear
from lotlake.llm.texts import (
    iter_chunks,
    hash_bytes,
    split_on_whitespace,
    sanitise_text,
    with_text_columns,
)
from lotlake.session import ship_package, stage

RARE_SYMBOLS = 256
END_TOKEN = 0

_RARE_SYMBOL_MASK = RARE_SYMBOLS - 1
_COUNTS_PER_FLUSH = 1 << 21
_PARAMETER_SHARDS = 256
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, log_symbols double, others array<struct<token: long, times: long>>"


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens``, their ``counts``, and the total add-one smoothed count of each symbol."""

    tokens: pd.Index
    counts: np.ndarray
    symbol_mass: np.ndarray

    def look_up(self, tokens: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return each token's frequency rank (-1 if not in this vocabulary) and its symbol."""
        ranks = self.tokens.get_indexer(tokens.values)
        has_own_symbol = (ranks >= 0) & (ranks + RARE_SYMBOLS < len(self.symbol_mass))
        return ranks, tokens.with_values(
            np.where(
                has_own_symbol, ranks + RARE_SYMBOLS, tokens.values & _RARE_SYMBOL_MASK
            )
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. Token counts that do not fit in ``vocabulary`` are stored in ``other_counts``."""

    network: LogBilinear
    vocabulary: Vocabulary
    other_counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Compute each full text's log10 probability (``score``) and per-token ``perplexity``.

        ``base_score`` is the log10 probability under an add-one smoothed unigram model. ``n_known`` is how many of the
        ``n_tokens`` tokens were seen in training. A null or empty text contains only the end token. There is one output
        row per input row, even for null or duplicate keys. Other columns are ignored. Empty input returns no rows.
        """
        texts = documents.select(col(key).alias("key"), col(text).alias("text"))
        scored = with_text_columns(
            texts,
            partial(_score, self.network, self.vocabulary),
            _PARTIAL_SCORES_SCHEMA,
            "text",
        )
        scored = stage(
            scored.drop("text").withColumn("row", monotonically_increasing_id())
        )

        # Only tokens outside the broadcast vocabulary are shuffled, once per text. A token unseen in training can
        # still be a hot key; both join sides come directly from a shuffle, so AQE splits the skewed partition.
        rare_token_stats = (
            scored.select("row", inline("others"))
            .join(self.other_counts, "token")
            .groupBy("row")
            .agg(
                F.sum("times").alias("other_known"),
                F.sum(col("times") * log10(col("n") + 1)).alias("other_log_counts"),
            )
        )
        log_counts = col("log_counts") + coalesce("other_log_counts", lit(0.0))
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        score = log_counts + col("log_symbols")
        return scored.join(rare_token_stats, "row", "left").select(
            col("key").alias(key),
            "n_tokens",
            (col("n_known") + coalesce("other_known", lit(0))).alias("n_known"),
            lit(self.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )


def train_language_model(
    documents: DataFrame,
    network_tokens: int = 3840,
    broadcast_tokens: int = 1 << 19,
    context: int = 3,
    dimensions: int = 16,
    rounds: int = 3,
    text: str = "text",
) -> LanguageModel:
    """Count all tokens in ``documents`` and train the network on them for one epoch.

    At most ``broadcast_tokens`` token counts are broadcast, and the top ``network_tokens`` of those get a dedicated
    symbol. The epoch is split into ``rounds`` rounds. In each, every task trains a replica on its partition and the
    replicas are averaged, so the result depends slightly on the partitioning. Null texts are treated as empty, and
    duplicate rows all count. If the input is empty, every token is out of vocabulary.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(sanitise_text(text).alias("text"))
    counts = stage(
        texts.mapInArrow(_count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )

    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
    count_histogram = (
        counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    count_values = count_histogram["n"].to_numpy()
    tokens_with_count = count_histogram["count"].to_numpy()
    max_rare_count = int(
        count_values[np.cumsum(tokens_with_count) > broadcast_tokens].max(initial=0)
    )
    vocabulary = _build_vocabulary(counts, max_rare_count, network_tokens)

    network = LogBilinear(vocabulary.symbol_mass, context, dimensions)
    for round_id in range(rounds):
        _train_round(
            texts.where(pmod(xxhash64("text"), lit(rounds)) == round_id),
            network,
            vocabulary,
            round_id,
        )
    train_tokens = int(count_values @ tokens_with_count)
    distinct_tokens = int(tokens_with_count.sum())
    return LanguageModel(
        network,
        vocabulary,
        counts.where(col("n") <= max_rare_count),
        train_tokens,
        distinct_tokens,
    )


def _tokenise(texts: pa.Array) -> RaggedArray:
    """Return each text's token hashes. The low bits of a hash hold its rare-symbol bucket."""
    words = split_on_whitespace(texts)
    prefix_hashes = hash_bytes(
        words.data, words.starts, np.minimum(words.lengths, 2)
    ).view(np.int64)
    tokens = (words.hashes().values.view(np.int64) & ~_RARE_SYMBOL_MASK) | (
        prefix_hashes & _RARE_SYMBOL_MASK
    )
    return RaggedArray(
        np.insert(tokens, words.bounds[1:], END_TOKEN),
        sizes_to_bounds(np.diff(words.bounds) + 1),
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        count_by_key(_tokenise(chunk["text"]).values) for chunk in iter_chunks(batches)
    )
    for buffered_counts in rebatch(chunk_counts, _COUNTS_PER_FLUSH):
        yield pa.record_batch(list(count_by_key(*buffered_counts)), ["token", "n"])


def _build_vocabulary(
    counts: DataFrame, max_rare_count: int, network_tokens: int
) -> Vocabulary:
    frequent = (
        counts.where(col("n") > max_rare_count)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    tokens = frequent["token"].to_numpy()
    token_counts = frequent["n"].to_numpy()
    dedicated_mass = token_counts[:network_tokens] + 1.0
    rare_mass = 1.0 - np.bincount(
        tokens[:network_tokens] & _RARE_SYMBOL_MASK, dedicated_mass, RARE_SYMBOLS
    )
    for symbol, mass in (
        counts.groupBy(col("token").bitwiseAND(_RARE_SYMBOL_MASK))
        .agg(F.sum(col("n") + 1))
        .collect()
    ):
        rare_mass[symbol] += mass
    return Vocabulary(
        pd.Index(tokens), token_counts, np.concatenate([rare_mass, dedicated_mass])
    )


def _train_round(
    texts: DataFrame, network: LogBilinear, vocabulary: Vocabulary, number: int
) -> None:
    """Train one replica per partition and set the network's parameters to their mean, weighted by token count."""
    initial_state = texts.sparkSession.sparkContext.broadcast((network, vocabulary))
    schema = "shard long, tokens long, weighted binary"
    replicas = texts.mapInArrow(partial(_train_replica, initial_state, number), schema)
    summed = (
        replicas.repartition("shard")
        .mapInArrow(_sum_shards, schema)
        .toArrow()
        .sort_by("shard")
    )
    initial_state.destroy()
    if len(summed):
        network.parameters = (
            RaggedArray.from_binary(summed["weighted"], np.float64).values
            / summed["tokens"][0].as_py()
        )


def _train_replica(
    start: Broadcast, number: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    network, vocabulary = start.value
    replica, n_tokens = copy.deepcopy(network), 0
    rng = np.random.default_rng([number, TaskContext.get().partitionId()])
    for chunk in iter_chunks(batches):
        _, symbols = vocabulary.look_up(_tokenise(chunk["text"]))
        replica.train(symbols, rng)
        n_tokens += len(symbols.values)
    if n_tokens:
        shards = [
            shard.tobytes()
            for shard in np.array_split(
                replica.parameters * n_tokens, _PARAMETER_SHARDS
            )
        ]
        yield pa.record_batch(
            {
                "shard": np.arange(len(shards)),
                "tokens": [n_tokens] * len(shards),
                "weighted": shards,
            }
        )


def _sum_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_counts, sums = {}, {}
    for batch in batches:
        values = RaggedArray.from_binary(batch["weighted"], np.float32)
        for shard, count, weighted in zip(
            batch["shard"].to_pylist(), batch["tokens"].to_pylist(), values
        ):
            token_counts[shard] = token_counts.get(shard, 0) + count
            sums[shard] = sums.get(shard, 0) + weighted.astype(np.float64)
    if sums:
        weighted = [values.tobytes() for values in sums.values()]
        yield pa.record_batch(
            {
                "shard": list(sums),
                "tokens": list(token_counts.values()),
                "weighted": weighted,
            }
        )


def _score(
    network: LogBilinear, vocabulary: Vocabulary, texts: pa.Array
) -> pa.StructArray:
    tokens = _tokenise(texts)
    ranks, symbols = vocabulary.look_up(tokens)
    known_ranks = tokens.with_values(ranks).where(ranks >= 0)
    rare_tokens, rare_counts = tokens.where(ranks < 0).counted()
    log_symbols = (
        network.log_probabilities(symbols)
        - np.log(vocabulary.symbol_mass)[symbols.values]
    )
    return to_struct_array(
        n_tokens=tokens.sizes,
        n_known=known_ranks.sizes,
        log_counts=row_sums(
            np.log10(vocabulary.counts[known_ranks.values] + 1.0), known_ranks.bounds
        ),
        log_symbols=row_sums(log_symbols, tokens.bounds) / math.log(10),
        others=to_list_array(
            to_struct_array(token=rare_tokens.values, times=rare_counts),
            rare_tokens.bounds,
        ),
    )
