"""Tests for language identification and toxicity classification on held-out texts."""

from random import Random

import pytest

from lotlake.llm.language_id import train_language_identifier
from lotlake.llm.toxicity import THRESHOLD, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    words,
)

LANGUAGE_FAMILIES = {
    "en": "germanic",
    "de": "germanic",
    "es": "romance",
    "pt": "romance",
    "xx": "other",
}


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 3, language), language) for language in [*SYLLABLES] * 30
    ]
    rows += [(None, "en"), ("th", None), ("1", "zz")]
    return train_language_identifier(table(spark, rows, text="string", lang="string"))


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(2)
    insults = ["Zorbo", "blaggit", "blaggum", "blaggox"]
    toxic_texts = [
        f"{generate_text(rng, 3)} Er {insult} st. {generate_text(rng, 3)}"
        for insult in insults * 10
    ]
    rows = [(text, 1) for text in toxic_texts] + [
        (generate_text(rng, 7), 0) for _ in range(300)
    ]
    rows += [*rows[:9], (None, 0), ("zorbo", None)]
    return train_toxicity_model(table(spark, rows, text="string", toxic="int32"))


def test_distinguishes_languages_within_same_family(spark, identifier):
    rng, languages = Random(3), [*SYLLABLES] * 20
    rows = identifier.identify(
        documents(spark, [generate_text(rng, 2, language) for language in languages])
    ).collect()
    assert [(row.lang_pred, row.family) for row in rows] == [
        (language, LANGUAGE_FAMILIES[language]) for language in languages
    ]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, identifier
):
    long_text = generate_text(Random(4), 500, "de") + generate_text(
        Random(4), 25_000, "xx"
    )
    texts = [None, "", "12 ½ -- 😀\u00a0", long_text, long_text, "广"]
    docs_df = documents(spark, texts, [None, 1, 2, 3, 3, 4])
    rows = identifier.identify(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert [row.lang_pred for row in rows[3:5]] == ["xx", "xx"] and rows[
        5
    ].lang_pred in SYLLABLES
    assert (
        identifier.keep_identified(docs_df, ["xx"], min_score=0.9).collect()
        == docs_df.collect()[3:5]
    )


def test_locates_toxic_sentence_using_only_document_labels(spark, toxicity):
    rng = Random(5)
    prefix = "Ünïcode 广 first.\n" + generate_text(rng, 2) + " "
    padding = generate_text(rng, 30_000)
    texts = [
        f"{prefix}Th ZORBO, wh! {generate_text(rng, 2)}",
        f"{padding} An unseen blaggest.",
    ]
    first, second = toxicity.score(documents(spark, texts)).collect()
    assert [(span.start, span.text) for span in first.offending] == [
        (len(prefix), "Th ZORBO, wh")
    ]
    assert [span.text for span in second.offending] == ["An unseen blaggest"]
    assert first.score > first.offending[0].score > 0.5


def test_learns_inflected_toxic_stem_from_few_labels(spark):
    rng = Random(7)

    def generate_toxic_text() -> str:
        return " ".join(
            f"{generate_text(rng, 2)} Er blagg{suffix} st."
            for suffix in words(rng, 3, "es")
        )

    rows = [(generate_toxic_text(), 1) for _ in range(4)] + [
        (generate_text(rng, 9), 0) for _ in range(40)
    ]
    model = train_toxicity_model(table(spark, rows, text="string", toxic="int32"))
    held_out = [generate_toxic_text() for _ in range(10)] + [
        generate_text(rng, 9) for _ in range(50)
    ]
    flagged = [
        row.score >= THRESHOLD
        for row in model.score(documents(spark, held_out)).collect()
    ]
    assert flagged == [True] * 10 + [False] * 50


def test_toxicity_filter_keeps_clean_and_edge_case_texts(spark, toxicity):
    rng = Random(6)
    texts = [
        generate_text(rng, num_sentences) for num_sentences in [5] * 100 + [1000]
    ] + EDGE_CASE_TEXTS * 2
    docs_df = documents(spark, texts)
    assert all(
        0 < row.score < THRESHOLD and row.offending == []
        for row in toxicity.score(docs_df).collect()
    )
    assert (
        toxicity.keep_clean(documents(spark, [*texts, "Er zorbo"])).collect()
        == docs_df.collect()
    )


def test_models_handle_empty_training_and_scoring_data(spark, identifier, toxicity):
    empty_df = table(spark, [], text="string", lang="string", toxic="int32")
    docs_df = documents(spark, ["some words"])
    assert (
        train_language_identifier(empty_df).identify(docs_df).first().lang_pred == "und"
    )
    assert train_toxicity_model(empty_df).score(docs_df).first().score < THRESHOLD
    assert (
        identifier.identify(empty_df).collect()
        == toxicity.score(empty_df).collect()
        == []
    )


def test_models_train_on_single_example(spark):
    single_row_df = table(
        spark, [("Words.", "en", 1)], text="string", lang="string", toxic="int32"
    )
    assert (
        train_language_identifier(single_row_df)
        .identify(single_row_df)
        .first()
        .lang_pred
        == "en"
    )
    assert (
        train_toxicity_model(single_row_df).score(single_row_df).first().score
        > THRESHOLD
    )
