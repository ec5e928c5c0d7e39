"""Tests for extracting raw JSON record arrays from a batch of responses."""

import json
import tracemalloc

import pyarrow as pa

from lotlake.functions.json_spans import _extract_raw_values


def test_extracts_raw_arrays_without_copying_batch():
    documents = pa.array(
        [
            json.dumps({"note": "x" * 10_000, "value": ["é"]}, ensure_ascii=False),
            "{}",
            "",
        ]
        * 500
    )
    assert len(_extract_raw_values(documents[:0], ["value"])) == 0
    tracemalloc.start()
    raw_values = _extract_raw_values(documents, ["value"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    raw_values.validate(full=True)
    assert (
        raw_values.to_pylist() == ['["é"]', None, None] * 500
        and peak_bytes < documents.nbytes / 10
    )
