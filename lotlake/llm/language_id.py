"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte trigrams. An SVM that only has to
separate two similar languages can rely on the few spellings that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    row_sums,
    run_starts,
    sigmoid,
    to_struct_array,
)
from lotlake.llm.sampling import labelled_sample, releasing_memory
from lotlake.llm.texts import (
    Texts,
    iter_chunks,
    apply_text_udf,
    sanitise_text,
    with_text_columns,
)

UNDETERMINED = "und"
OTHER_FAMILY = "other"

# ISO 639-1 codes of widely written languages, by family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

FEATURE_BITS = 16
MAX_SVMS = 1024
SVM_COST = 4.0
SVM_TOLERANCE = 0.05
SVM_MAX_EPOCHS = 20
MARGIN_SLOPE = 5.0

_PREDICTION_SCHEMA = "lang_pred string, family string, score double"


class _TrigramProfiles(NamedTuple):
    """Sparse unit vectors: each text's hashed trigram ``features`` and the square roots of their relative frequency."""

    features: RaggedArray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        return _TrigramProfiles(
            self.features.take(rows),
            self.features.with_values(self.values).take(rows).values,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(
            weights.take(self.features.values) * self.values, self.features.bounds
        )


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One SVM per pair of classes in ``names``; a positive margin is a vote for the first class of the pair."""

    names: np.ndarray
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, profiles: _TrigramProfiles, labels: np.ndarray) -> Self:
        classes, class_ids = np.unique(labels, return_inverse=True)
        svms = {}
        for pair in combinations(range(len(classes)), 2):
            rows = np.flatnonzero(np.isin(class_ids, pair))
            svms[pair] = _fit_svm(
                profiles.take(rows), np.where(class_ids[rows] == pair[0], 1.0, -1.0)
            )
        return cls(classes, svms)

    def decide(self, profiles: _TrigramProfiles) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its minimum pairwise confidence, which also breaks ties."""
        shape = (len(self.names), len(profiles.features))
        votes = np.zeros(shape)
        confidence = np.ones(shape)
        for (first, second), weights in self.machines.items():
            margin = profiles.dot(weights).astype(np.float64)
            for class_id, class_margin in ((first, margin), (second, -margin)):
                votes[class_id] += class_margin > 0
                confidence[class_id] = np.minimum(
                    confidence[class_id], sigmoid(MARGIN_SLOPE * class_margin)
                )
        best = np.argmax(votes + confidence / 2, axis=0)
        return self.names[best], confidence[best, np.arange(len(best))]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier plus one language classifier per family: at most ``MAX_SVMS`` SVMs of 256 KiB each."""

    families: _OneVsOneClassifier
    languages: dict[str, _OneVsOneClassifier]

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its ``family`` and a confidence ``score`` from 0 to 1, based only on the row's full text.

        Null texts and texts with no letters get ``und``, a null family and score 0, as do all texts if there was no
        training data. Exact ties go to the first label in sort order. All rows are retained, including duplicates,
        and existing columns with these three names are replaced. Empty input returns no rows.
        """
        return with_text_columns(documents, self._predict, _PREDICTION_SCHEMA, text)

    def keep_identified(
        self,
        documents: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (any by default) scoring at least ``min_score``. Adds no columns."""
        prediction = apply_text_udf(
            documents.sparkSession, self._predict, _PREDICTION_SCHEMA, text
        )
        language_filter = (
            prediction["lang_pred"] != UNDETERMINED
            if languages is None
            else prediction["lang_pred"].isin(*languages)
        )
        return documents.where(language_filter & (prediction["score"] >= min_score))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        profiles = _build_profiles(texts)
        family = np.full(len(texts), None, object)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            nonempty_rows = np.flatnonzero(profiles.features.sizes)
            family[nonempty_rows], score[nonempty_rows] = self.families.decide(
                profiles.take(nonempty_rows)
            )
        for name, classifier in self.languages.items():
            family_rows = np.flatnonzero(family == name)
            language[family_rows], confidence = classifier.decide(
                profiles.take(family_rows)
            )
            score[family_rows] *= confidence
        return to_struct_array(
            lang_pred=pa.array(language, pa.string()),
            family=pa.array(family, pa.string()),
            score=score,
        )


@releasing_memory()
def train_language_identifier(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_bytes: int = 12 * 1024**2,
    language: str = "lang",
    text: str = "text",
) -> LanguageIdentifier:
    """Train on at most ``sample_bytes`` of untruncated texts, with an equal byte budget per language.

    Languages not listed in ``families`` are assigned to the family ``other``. Rows with a null language or no letters
    are ignored, and duplicates count once.
    """
    examples = documents.select(
        col(language).cast("string").alias("label"), sanitise_text(text).alias("text")
    )
    sample = labelled_sample(
        examples.where(col("label").isNotNull()), sample_bytes
    ).rows
    profiles = _build_sample_profiles(sample)
    nonempty_rows = np.flatnonzero(profiles.features.sizes)
    profiles, labels = (
        profiles.take(nonempty_rows),
        sample["label"].to_numpy()[nonempty_rows],
    )

    family_by_language = {
        code: name for name, codes in families.items() for code in codes
    }
    family_labels = np.array(
        [family_by_language.get(label, OTHER_FAMILY) for label in labels], object
    )
    rows_by_family = {
        name: np.flatnonzero(family_labels == name) for name in np.unique(family_labels)
    }
    class_counts = [
        len(rows_by_family),
        *(len(set(labels[rows])) for rows in rows_by_family.values()),
    ]
    if sum(comb(count, 2) for count in class_counts) > MAX_SVMS:
        raise ValueError(
            f"these languages need over {MAX_SVMS} machines; divide them into smaller families"
        )
    classifiers = {
        name: _OneVsOneClassifier.fit(profiles.take(rows), labels[rows])
        for name, rows in rows_by_family.items()
    }
    return LanguageIdentifier(
        _OneVsOneClassifier.fit(profiles, family_labels), classifiers
    )


def _build_profiles(column: pa.Array) -> _TrigramProfiles:
    """Build one chunk's profiles from the trigram centred on each letter byte. Non-letters all map to one separator."""
    texts = Texts.of(pc.utf8_lower(column))
    letters = np.insert(
        texts.values * texts.classes(str.isalpha), texts.bounds, 0
    ).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), texts.sizes + 1)[:-1]
    packed_keys = np.sort(
        (row_ids << FEATURE_BITS | trigrams * 0x9E3779B1 >> 32 - FEATURE_BITS)[
            letters[1:-1] > 0
        ]
    )
    run_offsets = np.flatnonzero(run_starts(packed_keys))
    counts = np.diff(run_offsets, append=len(packed_keys))
    packed_keys = packed_keys[run_offsets]
    bounds = np.searchsorted(
        packed_keys >> FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    frequencies = counts / np.repeat(row_sums(counts, bounds), np.diff(bounds))
    return _TrigramProfiles(
        RaggedArray(packed_keys.astype(np.uint16), bounds),
        np.sqrt(frequencies, dtype=np.float32),
    )


def _build_sample_profiles(sample: pa.Table) -> _TrigramProfiles:
    columns = [chunk["text"] for chunk in iter_chunks(sample.to_batches())] or [
        pa.array([], pa.string())
    ]
    parts = list(map(_build_profiles, columns))
    features = np.concatenate([part.features.values for part in parts])
    sizes = np.concatenate([part.features.sizes for part in parts])
    return _TrigramProfiles(
        RaggedArray(features, sizes_to_bounds(sizes)),
        np.concatenate([part.values for part in parts]),
    )


def _fit_svm(profiles: _TrigramProfiles, labels: np.ndarray) -> np.ndarray:
    """Minimise the hinge loss on unit vectors by dual coordinate descent (Hsieh et al., 2008)."""
    examples = list(
        zip(
            profiles.features,
            profiles.features.with_values(profiles.values),
            labels.tolist(),
        )
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(SVM_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(examples)).tolist():
            features, values, label = examples[index]
            margin_violation = 1 - label * float(weights.take(features) @ values)
            if step := min(
                max(margin_violation, -duals[index]), SVM_COST - duals[index]
            ):
                duals[index] += step
                weights[features] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < SVM_TOLERANCE:
            break
    return weights
