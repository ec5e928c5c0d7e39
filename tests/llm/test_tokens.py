"""Tests for token counting and sequence packing, using the tokenizer library as the reference."""

import json
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotlake.llm import pretokens
from lotlake.llm.packing import ID_TYPE, pack_documents, assemble_sequences
from lotlake.llm.pretokens import CachedEncoder, TokenizerFile
from lotlake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from lotlake.llm.token_counts import build_token_length_cache, with_token_counts
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BYTE_BPE = TokenizerFile.read(COUNTING_TOKENIZER)
WORD_BPE = TokenizerFile.read(PACKING_TOKENIZER)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(Random(seed), 9, "es") for seed in (1, 1, 2)),
    generate_text(Random(3), 4000),
]
FRAGMENTS = [
    *" \n\t\r'sSaé1٣.,<|>=İΣ\u00a0\u2028\x85\x1c\u0301\u0338\u0958\u1100\u1161😀",
    "<|endoftext|>",
    "'ll",
    "  ",
]


def encode_with_reference_tokenizer(
    file: TokenizerFile, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = file.load()
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE], ids=["byte", "word"])
def test_cached_encoder_matches_reference_with_small_cache(file, monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_SLOTS", 16)
    monkeypatch.setattr(pretokens, "CACHE_IDS", 500)
    tokenizer = file.load()
    encoder = CachedEncoder(tokenizer)
    assert encoder.respects_cuts

    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
        )
    )
    def assert_matches_reference(texts):
        actual = [ids.tolist() for ids in encoder.ids(pa.array(texts, pa.string()))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_falls_back_to_full_text_encoding_for_incompatible_pretokenizer():
    definition = json.loads(BYTE_BPE.content)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    file = TokenizerFile(json.dumps(definition))
    actual = CachedEncoder(file.load()).ids(pa.array(TEXTS[1:8]))
    assert [ids.tolist() for ids in actual] == encode_with_reference_tokenizer(
        file, TEXTS[1:8]
    )


def test_token_counts_are_exact_and_require_no_shuffle(spark):
    counts_df = with_token_counts(
        documents(spark, TEXTS, [None, 1, *range(1, len(TEXTS) - 1)]), BYTE_BPE
    )
    assert [row.n_tokens for row in counts_df.collect()] == list(
        map(len, encode_with_reference_tokenizer(BYTE_BPE, TEXTS))
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_length_cache_contains_only_frequent_pretokens(spark):
    cache = build_token_length_cache(
        documents(spark, [" the" * 9 + " thwhing" * 5]), BYTE_BPE
    )
    keys = (
        CachedEncoder(BYTE_BPE.load())
        .pretokens(pa.array([" the thwhing unseen"]))
        .hashes()
        .values
    )
    assert cache.lookup(keys).tolist() == [
        1,
        len(encode_with_reference_tokenizer(BYTE_BPE, [" thwhing"])[0]),
        -1,
    ]


def test_segments_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    segments_df = pack_documents(
        documents(spark, TEXTS), WORD_BPE, end_id=1, sequence_length=64
    )
    rows = sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    expected = [[*ids, 1] for ids in encode_with_reference_tokenizer(WORD_BPE, TEXTS)]
    token_stream = [token for ids in expected for token in ids]

    position = 0
    for segment in rows:
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 64
        ) and 0 < segment.length <= 64 - segment.offset
        assert (
            np.frombuffer(segment.ids, ID_TYPE).tolist()
            == expected[segment.doc_id][segment.start :][: segment.length]
        )
        assert segment.doc_tokens == len(expected[segment.doc_id])
        position += segment.length
    assert position == len(token_stream)

    sequences = sorted(
        assemble_sequences(segments_df, pad_id=0, sequence_length=64).collect()
    )
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), ID_TYPE
    ).tolist() == token_stream + [0] * (-position % 64)
    doc_ids_per_sequence = [
        [segment.doc_id for segment in group]
        for _, group in groupby(rows, lambda segment: segment.sequence_id)
    ]
    assert [
        [boundary.doc_id for boundary in row.boundaries] for row in sequences
    ] == doc_ids_per_sequence


def test_packs_null_and_duplicate_keys_without_padding_power_of_two_length(spark):
    (row,) = assemble_sequences(
        pack_documents(
            documents(spark, [None, "", "", ""], [None, None, 7, 7]), WORD_BPE, 70_000
        ),
        0,
    ).collect()
    assert np.frombuffer(row.ids, ID_TYPE).tolist() == [70_000] * 4


def test_empty_input_returns_no_rows(spark):
    assert with_token_counts(documents(spark, []), BYTE_BPE).collect() == []
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), WORD_BPE, 1), 0
        ).collect()
        == []
    )
