"""Tests that training releases the sample's memory and retains only the model. The texts are synthetic."""

from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from lotlake.llm.language_id import train_language_identifier
from lotlake.llm.toxicity import train_toxicity_model
from tests.llm.corpus import generate_text, table


@pytest.mark.parametrize("train", [train_language_identifier, train_toxicity_model])
def test_training_releases_sample_memory(spark, monkeypatch, train):
    rows = [(generate_text(Random(seed), 50), "en", seed % 2) for seed in range(40)]
    training_df = table(spark, rows, text="string", lang="string", toxic="int64")
    allocated_bytes = []
    pool = Mock()
    pool.release_unused.side_effect = lambda: allocated_bytes.append(
        pa.total_allocated_bytes()
    )
    monkeypatch.setattr(pa, "system_memory_pool", lambda: pool)
    train(training_df)
    assert (
        allocated_bytes
        and allocated_bytes[-1]
        < max(allocated_bytes) - sum(len(text) for text, *_ in rows) / 2
    )
