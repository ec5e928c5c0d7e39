"""Tests for language-model scoring: exact counts, normalised probabilities and improvement on held-out text."""

import re
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from lotlake.llm.arrays import RaggedArray
from lotlake.llm.lm_scoring import train_language_model
from lotlake.llm.log_bilinear import LogBilinear
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def tokens(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def test_trained_network_probabilities_sum_to_one():
    vocab_size, rng = 150, np.random.default_rng(0)
    network = LogBilinear(np.ones(vocab_size), context=2, dimensions=16)
    cyclic_sequence = RaggedArray(
        np.arange(300_000) % vocab_size, np.array([0, 300_000])
    )
    network.train(cyclic_sequence, rng)
    continuations = np.column_stack(
        [np.full(vocab_size, 7), np.full(vocab_size, 8), np.arange(vocab_size)]
    )
    probabilities = np.exp(
        network.log_probabilities(
            RaggedArray(continuations.ravel(), np.arange(vocab_size + 1) * 3)
        )[2::3]
    )
    assert (
        probabilities.sum() == pytest.approx(1, abs=1e-5)
        and probabilities.argmax() == 9
    )


def test_counts_are_exact_above_broadcast_limit_and_model_beats_unigram_baseline(spark):
    rng = Random(1)
    training_texts = [
        generate_text(rng, 30, language) for language in ["en", "es", "xx"] * 150
    ] + EDGE_CASE_TEXTS * 2
    held_out = [generate_text(rng, 30, language) for language in ("en", "es", "xx")]
    texts = [
        *held_out,
        "never SEEN before",
        generate_text(rng, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    model = train_language_model(
        documents(spark, training_texts).coalesce(2),
        network_tokens=200,
        broadcast_tokens=500,
    )
    scores = collect_by_id(model.score(documents(spark, texts)))

    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert len(model.vocabulary.tokens) <= 500 < len(counts)
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        row = scores[doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(doc_tokens), counts.total())
        assert row.n_known == sum(token in counts for token in doc_tokens)
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 1) / smoothed_total) for token in doc_tokens),
            rel=1e-9,
        )
        assert row.score < 0
    assert all(
        scores[doc_id].score > 0.97 * scores[doc_id].base_score for doc_id in range(3)
    )


def test_empty_training_set_scores_every_row_with_all_tokens_unseen(spark):
    model = train_language_model(documents(spark, []))
    rows = model.score(documents(spark, ["a b", "a b", None], [1, 1, None])).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ) == {
        (1, 3, 0, 0.0): 2,
        (None, 1, 0, 0.0): 1,
    }
    assert model.score(documents(spark, [])).collect() == []
