"""Cached tokenisation of pre-tokens, the text spans that a BPE tokenizer encodes independently."""

import os
import string
import unicodedata
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lotlake.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges
from lotlake.llm.texts import Spans, Texts

CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23

_UNSURE, _WIDE_BLANK, _SPACE, _BREAK, _LETTER, _DIGIT, _MARK = range(7)

# Covers every kind of split point, to check that a tokenizer is compatible before relying on them.
_TRIAL_TEXT = "It's 12,5%  off:\n\n\ncafé-No7x\t(a)\r\n b.\nC \n"


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` JSON file, serialised with the job so executors need no local copy."""

    content: str = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Self:
        """Read ``name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class CachedEncoder:
    """A tokenizer with a direct-mapped pre-token cache that is cleared once it exceeds ``CACHE_IDS`` token ids.

    Texts are split only where GPT-2-style patterns are guaranteed to split. Around apostrophes, special tokens and
    unusual characters, adjacent pre-tokens are left joined for the tokenizer to split. If these splits change the
    tokenizer's output on a test string, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = set(string.punctuation) - set("".join(special_tokens)) - {"'"}
        self._clear()
        test_text = _TRIAL_TEXT + "".join(
            f"a{token}b  {token} " for token in special_tokens
        )
        spans = self._cut(Texts.of(pa.array([test_text])))
        ids, _ = self._encode(spans.strings(np.arange(len(spans.starts))))
        self.respects_cuts = (
            ids.tolist() == tokenizer.encode(test_text, add_special_tokens=False).ids
        )

    def pretokens(self, column: pa.Array) -> Spans:
        texts = Texts.of(column)
        return (
            self._cut(texts)
            if self.respects_cuts
            else texts.cut(np.zeros(len(texts.values), bool))
        )

    def lengths(
        self, pretokens: Spans, keys: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token at ``indices``. ``keys`` holds the hashes of all pre-tokens."""
        return self._locate(pretokens, keys[indices], indices)[1]

    def ids(self, column: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        pretokens = self.pretokens(column)
        starts, lengths = self._locate(
            pretokens, pretokens.hashes().values, np.arange(len(pretokens.starts))
        )
        return RaggedArray(
            self._ids[concat_ranges(starts, lengths)],
            sizes_to_bounds(lengths)[pretokens.bounds],
        )

    def _clear(self) -> None:
        self._entries = np.zeros(
            CACHE_SLOTS, [("key", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self._ids, self._used = np.empty(0, np.uint32), 0

    def _locate(
        self, pretokens: Spans, keys: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offsets and token counts of the pre-tokens at ``indices``, encoding any cache misses."""
        if self._used > CACHE_IDS:
            self._clear()
        entries = self._entries.take(self._slots(keys))
        misses = np.flatnonzero(entries["key"] != keys)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        ids, lengths = self._encode(pretokens.strings(indices[misses[first_indices]]))
        new_entries = np.rec.fromarrays(
            [new_keys, self._append(ids) + sizes_to_bounds(lengths)[:-1], lengths],
            entries.dtype,
        )
        self._entries[self._slots(new_keys)] = new_entries
        entries[misses] = new_entries[inverse]
        return entries["start"], entries["length"]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._entries) - 1)

    def _append(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used * 3 // 2)
        self._ids[start : self._used] = ids
        return start

    def _encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            np.array(pretokens).tolist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pretokens)
        )
        return np.array(encoding.ids, np.uint32), lengths

    def _cut(self, texts: Texts) -> Spans:
        classes = texts.classes(self._classify)
        is_regular = classes >= _LETTER
        is_whitespace = (classes >= _WIDE_BLANK) & (classes <= _BREAK)
        is_last_whitespace = (
            is_whitespace & (classes != _WIDE_BLANK) & np.append(is_regular[1:], False)
        )
        is_last_whitespace[texts.bounds[1:][texts.sizes > 0] - 1] = False
        split_before = is_last_whitespace.copy()
        split_before[1:] |= is_whitespace[1:] & ~is_whitespace[:-1]
        split_before[1:] |= (
            is_regular[1:] & is_regular[:-1] & (classes[1:] != classes[:-1])
        )
        split_before[1:] |= is_last_whitespace[:-1] & (classes[:-1] == _BREAK)
        return texts.cut(split_before)

    def _classify(self, character: str) -> int:
        if character in string.whitespace:
            return _SPACE if character == " " else _BREAK
        if character.isspace() and not character.isascii():
            return _WIDE_BLANK
        if character in string.digits:
            return _DIGIT
        if character in self._marks:
            return _MARK
        # The tokenizer has its own Unicode version and may normalise, so accept only letters that remain letters either way.
        is_stable_letter = (
            unicodedata.ucd_3_2_0.category(character).startswith("L")
            and character.isalpha()
        )
        return (
            _LETTER
            if is_stable_letter
            and unicodedata.normalize("NFKC", character).lower().isalpha()
            else _UNSURE
        )


@lru_cache(maxsize=1)
def worker_encoder(file: TokenizerFile) -> CachedEncoder:
    """Return this Python worker's encoder. Workers are reused, so its cache persists across tasks."""
    return CachedEncoder(file.load())
