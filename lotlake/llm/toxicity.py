"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their character n-grams. Noisy-OR pooling combines the scores:
``score = 1 - (1 - leak) * product(1 - sentence score)``, where the leak term models toxicity that no sentence explains.
Only documents are labelled, but the fitted sentence scores locate the toxic content. Feature weights are non-negative,
so padding a document with benign text cannot hide that content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    row_sums,
    sigmoid,
    to_struct_array,
    count_by_key,
)
from lotlake.llm.sampling import labelled_sample, releasing_memory
from lotlake.llm.texts import (
    Spans,
    Texts,
    iter_chunks,
    hash_bytes,
    apply_text_udf,
    sanitise_text,
    with_text_columns,
)

THRESHOLD = 0.3

NGRAM_BYTE_LENGTHS = (4, 5, 6)
MIN_TOXIC_DOCUMENTS = 2
L1_PENALTY = 0.5
TRAINING_STEPS = 400
LEARNING_RATE = 0.2

# Ramp up the L1 penalties. While all sentence scores are near 0, the loss gradient is too small to overcome them.
WARM_UP_STEPS = 100

# Pseudo-count of clean sentences. Prevents a small training set from associating document length with toxicity.
PRIOR_SENTENCE_COUNT = 50_000

_START_BIAS, _START_LEAK = -9.0, -4.0
_BETWEEN, _WORD, _SENTENCE_END = range(3)
_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, text: string, score: double>>"
)


class _ParsedSentences(NamedTuple):
    """A chunk's sentence spans, the word IDs in each sentence, and the features of each distinct word."""

    spans: Spans
    words: RaggedArray
    word_features: RaggedArray


class _TrainingBags(NamedTuple):
    """Training instances, each with its feature indices, document index and the number of sentences it represents."""

    features: RaggedArray
    documents: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with ``weights`` for hashed ``features``. The sentence ``bias`` and the ``leak`` are logits."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a document-level ``score`` from 0 to 1 and the ``offending`` sentences in document order.

        A sentence is offending if its own score reaches ``THRESHOLD``. If only the document score does, the
        highest-scoring sentence is reported, including ties. ``start`` is a zero-based character offset. Null texts
        and texts with no words get the leak probability. All rows, including duplicates, and all columns are
        preserved, except that existing ``score`` and ``offending`` columns are overwritten. Empty input produces
        empty output.
        """
        return with_text_columns(documents, self._predict, _SCORE_SCHEMA, text)

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        prediction = apply_text_udf(
            documents.sparkSession, self._predict, _SCORE_SCHEMA, text
        )
        return documents.where(prediction["score"] < threshold)

    def _predict(self, column: pa.Array) -> pa.StructArray:
        texts = Texts.of(column)
        spans, words, word_features = _parse_sentences(texts)
        weights = np.append(self.weights, 0.0)[
            self.features.get_indexer(word_features.values)
        ]
        logits = self.bias + row_sums(
            row_sums(weights, word_features.bounds)[words.values], words.bounds
        )
        doc_scores = -np.expm1(
            -np.logaddexp(0, self.leak)
            - row_sums(np.logaddexp(0, logits), spans.bounds)
        )

        sentence_scores = sigmoid(logits)
        doc_indices = RaggedArray(logits, spans.bounds).owners
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        thresholds = np.where(
            doc_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
        )
        offending_indices = np.flatnonzero(sentence_scores >= thresholds[doc_indices])
        offending = to_struct_array(
            start=_count_characters_between(
                texts,
                texts.bounds[doc_indices[offending_indices]],
                spans.starts[offending_indices],
            ),
            text=spans.strings(offending_indices),
            score=sentence_scores[offending_indices],
        )
        return to_struct_array(
            score=doc_scores,
            offending=to_list_array(
                offending, np.searchsorted(offending_indices, spans.bounds)
            ),
        )


@releasing_memory()
def train_toxicity_model(
    documents: DataFrame,
    sample_bytes: int = 24 * 1024**2,
    max_features: int = 4096,
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on a sample of whole documents totalling at most ``sample_bytes``.

    Half of the budget goes to toxic documents, whose ``label`` is true or non-zero. The ``max_features`` features most
    associated with toxic documents are selected. Rows with a null label are ignored, duplicates count once and null
    texts are treated as empty. With no toxic examples, every text scores near 0.
    """
    examples_df = documents.select(
        col(label).cast("boolean").alias("label"), sanitise_text(text).alias("text")
    )
    return _train_model(
        *labelled_sample(examples_df.where(col("label").isNotNull()), sample_bytes),
        max_features,
    )


def _train_model(
    sample: pa.Table, sample_fractions: dict[object, float], max_features: int
) -> ToxicityModel:
    """Fit the model. Features need ten times the memory of their text, so the sample is parsed twice, in chunks."""
    if True not in sample_fractions:
        return ToxicityModel(
            pd.Index(np.empty(0, np.uint64)), np.empty(0), -np.inf, _START_LEAK
        )
    is_toxic = sample["label"].to_numpy()
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    features, penalties = _select_features(
        *_compute_feature_usage(sample), base_rate, max_features
    )
    sample_weights = np.where(
        is_toxic, 1.0, sample_fractions[True] / sample_fractions.get(False, 1.0)
    )
    weights, bias, leak = _fit_noisy_or(
        _build_training_bags(_parse_sample(sample), features),
        penalties,
        is_toxic,
        sample_weights,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, leak)


def _parse_sample(sample: pa.Table) -> Iterator[_ParsedSentences]:
    return (
        _parse_sentences(Texts.of(chunk["text"]))
        for chunk in iter_chunks(sample.to_batches())
    )


def _classify(character: str) -> int:
    return (
        _WORD
        if character.isalnum()
        else _SENTENCE_END if character in ".!?\n…。！？" else _BETWEEN
    )


def _parse_sentences(texts: Texts) -> _ParsedSentences:
    classes = texts.classes(_classify)
    words = texts.runs(classes == _WORD)
    ends = np.searchsorted(words.starts, np.flatnonzero(classes == _SENTENCE_END))
    bounds = np.union1d(ends, words.bounds)
    starts = words.starts[bounds[:-1]]
    last_word_indices = bounds[1:] - 1
    lengths = (
        words.starts[last_word_indices] + words.lengths[last_word_indices] - starts
    )

    word_ids, unique_hashes = pd.factorize(words.hashes().values)
    representative_indices = np.empty(len(unique_hashes), np.int64)
    representative_indices[word_ids] = np.arange(len(word_ids))
    spans = Spans(texts.values, starts, lengths, np.searchsorted(bounds, words.bounds))
    return _ParsedSentences(
        spans,
        RaggedArray(word_ids.astype(np.int32), bounds),
        _extract_word_features(words.strings(representative_indices)),
    )


def _extract_word_features(words: pa.Array) -> RaggedArray:
    """Hash each lowercased, space-padded word and its shorter n-grams."""
    padded_words = Texts.of(
        pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    )
    widths = np.column_stack(
        [padded_words.sizes, np.tile(NGRAM_BYTE_LENGTHS, (len(padded_words), 1))]
    )
    counts = padded_words.sizes[:, None] - widths + 1
    counts[:, 1:][counts[:, 1:] < 2] = 0
    starts = concat_ranges(
        np.repeat(padded_words.bounds[:-1], widths.shape[1]), counts.ravel()
    )
    hashes = hash_bytes(
        padded_words.values, starts, np.repeat(widths.ravel(), counts.ravel())
    )
    return RaggedArray(hashes, sizes_to_bounds(counts.sum(axis=1)))


def _count_characters_between(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    continuation_offsets = np.flatnonzero(texts.values >> 6 == 0b10)
    return (
        ends
        - starts
        - (
            np.searchsorted(continuation_offsets, ends)
            - np.searchsorted(continuation_offsets, starts)
        )
    )


def _expand_word_features(
    words: RaggedArray, word_features: RaggedArray
) -> RaggedArray:
    """Replace the words in each row with their features."""
    expanded = word_features.take(words.values)
    return RaggedArray(expanded.values, expanded.bounds[words.bounds])


@releasing_memory()
def _compute_feature_usage(sample: pa.Table) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the features in at least ``MIN_TOXIC_DOCUMENTS`` toxic documents, with their toxic and clean usage totals.

    Usage per document is the square root of the number of distinct words with the feature. A stem that appears in
    several forms therefore counts for more than one incidental word, while repeating a word has no effect.
    """

    def compute_document_usage(
        chunk: _ParsedSentences, word_features: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        document_words = RaggedArray(
            chunk.words.values, chunk.words.bounds[chunk.spans.bounds]
        ).distinct()
        features, word_counts = _expand_word_features(
            document_words, word_features.distinct()
        ).counted()
        return features.values, np.sqrt(word_counts)

    toxic_stats = None
    for chunk in _parse_sample(sample.filter(pc.field("label"))):
        features, usage = compute_document_usage(chunk, chunk.word_features)
        toxic_stats = (
            pd.concat(
                [toxic_stats, pd.DataFrame({"documents": 1, "uses": usage}, features)]
            )
            .groupby(level=0)
            .sum()
        )
    toxic_stats = toxic_stats[toxic_stats["documents"] >= MIN_TOXIC_DOCUMENTS]

    clean_usage = np.zeros(len(toxic_stats))
    for chunk in _parse_sample(sample.filter(~pc.field("label"))):
        clean_usage += np.bincount(
            *compute_document_usage(
                chunk, _index_features(chunk.word_features, toxic_stats.index)
            ),
            len(clean_usage),
        )
    return toxic_stats.index, toxic_stats["uses"].to_numpy(), clean_usage


def _select_features(
    candidates: pd.Index,
    toxic_usage: np.ndarray,
    clean_usage: np.ndarray,
    base_rate: float,
    max_features: int,
) -> tuple[pd.Index, np.ndarray]:
    """Return the top features by the Wilson lower bound of their toxic proportion, and the L1 penalty of each.

    To account for multiple comparisons, the penalty is large when a feature's lift over the base rate could be due
    to chance.
    """
    total_usage = toxic_usage + clean_usage
    top_indices = np.argsort(
        -(toxic_usage + 2 - 2 * np.sqrt(toxic_usage * clean_usage / total_usage + 1))
        / (total_usage + 4),
        kind="stable",
    )[:max_features]
    log_likelihood_ratio = toxic_usage * np.log(
        toxic_usage / total_usage / base_rate
    ) + clean_usage * np.log(np.maximum(clean_usage, 1) / total_usage / (1 - base_rate))
    return candidates[top_indices], L1_PENALTY * np.sqrt(
        len(candidates) * np.exp(-log_likelihood_ratio[top_indices])
    )


def _index_features(word_features: RaggedArray, features: pd.Index) -> RaggedArray:
    indices = features.get_indexer(word_features.values)
    return word_features.with_values(indices).where(indices >= 0)


def _build_training_bags(
    chunks: Iterable[_ParsedSentences], features: pd.Index
) -> _TrainingBags:
    """Encode sentences using the selected features.

    In each document, sentences with none of these features are collapsed into one empty instance with a repeat count.
    """
    encoded_chunks, sentence_counts = [], []
    for chunk in chunks:
        encoded_chunks.append(
            _expand_word_features(
                chunk.words, _index_features(chunk.word_features, features)
            )
        )
        sentence_counts.append(np.diff(chunk.spans.bounds))
    sizes = np.concatenate([sentences.sizes for sentences in encoded_chunks])
    sentences_per_doc = np.concatenate(sentence_counts)
    doc_indices = np.arange(len(sentences_per_doc))
    sentence_to_doc = np.repeat(doc_indices, sentences_per_doc)
    has_features = sizes > 0
    values = np.concatenate([sentences.values for sentences in encoded_chunks])
    return _TrainingBags(
        RaggedArray(
            values,
            sizes_to_bounds(
                np.concatenate([sizes[has_features], np.zeros_like(doc_indices)])
            ),
        ),
        np.concatenate([sentence_to_doc[has_features], doc_indices]),
        np.concatenate(
            [
                np.ones(has_features.sum()),
                np.bincount(sentence_to_doc[~has_features], minlength=len(doc_indices)),
            ]
        ),
    )


def _fit_noisy_or(
    bags: _TrainingBags,
    penalties: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float, float]:
    """Maximise the L1-regularised noisy-OR log-likelihood of the labels using projected Adam."""
    num_features = len(penalties)
    parameters = np.append(np.zeros(num_features), [_START_BIAS, _START_LEAK])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    sizes = bags.features.sizes
    for step in range(1, TRAINING_STEPS + 1):
        bias, leak = parameters[num_features:]
        logits = bias + row_sums(parameters[bags.features.values], bags.features.bounds)
        # A document is clean with probability exp(-hazard).
        hazard = np.logaddexp(0, leak) + np.bincount(
            bags.documents, bags.repeats * np.logaddexp(0, logits)
        )
        grad_hazard = sample_weights * np.where(
            is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0
        )
        grad_logits = grad_hazard[bags.documents] * bags.repeats * sigmoid(logits)
        grad_weights = np.bincount(
            bags.features.values, np.repeat(grad_logits, sizes), num_features
        )
        grad_weights = grad_weights + penalties * min(1, step / WARM_UP_STEPS) ** 3
        grad_bias = grad_logits.sum() + PRIOR_SENTENCE_COUNT * sigmoid(bias)
        gradient = np.append(
            grad_weights, [grad_bias, grad_hazard.sum() * sigmoid(leak)]
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        np.maximum(parameters[:num_features], 0, out=parameters[:num_features])
    return parameters[:num_features], *parameters[num_features:].tolist()
