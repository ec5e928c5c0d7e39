"""Round-trip tests for chat formatting. All conversations and attachments are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import col

from lotlake.llm import chat
from tests.compare import get_physical_plan
from tests.llm.corpus import collect_by_id, table

MEDIA_SIZE_FIELDS = {
    "width": "int32",
    "height": "int32",
    "seconds": "double",
    "pages": "int32",
}
MESSAGE_PARTS_TYPE = pa.list_(
    pa.struct(
        {"type": "string", "text": "string", "uri": "string", **MEDIA_SIZE_FIELDS}
    )
)


def turns(spark, rows):
    return table(
        spark,
        rows,
        conv_id="int64",
        turn="int64",
        role="string",
        parts=MESSAGE_PARTS_TYPE,
    )


def make_text_part(text: str | None) -> dict:
    return {"type": "text", "text": text}


def parse_formatted_chats(formatted_df):
    loss_text = chat.extract_loss_text(col("formatted"), col("loss_spans"))
    return collect_by_id(
        formatted_df.withColumns(
            {"turns": chat.parse_turns(col("formatted")), "loss": loss_text}
        ),
        "conv_id",
    )


def test_formats_media_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    image_part = {"type": "image", "uri": "a.png", "width": 449, "height": 448}
    user_parts = [
        make_text_part("é😀?"),
        image_part,
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        make_text_part("See "),
        {"type": "document", "uri": "c.pdf"},
        {"type": "sticker", "text": "<3"},
        None,
    ]
    segments = chat.format_segments(
        turns(spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)])
    )
    row = parse_formatted_chats(segments)[1]

    assert (
        row.formatted
        == "[INST]user\né😀?<|image|><|audio|>[/INST]<s>assistant\nSee <|document|>&lt;3</s>"
    )
    assert [
        (row.formatted[a.start :][: a.length], a.uri, a.n_tokens)
        for a in row.attachments
    ] == [
        ("<|image|>", "a.png", 512),
        ("<|audio|>", "b.wav", 75),
        ("<|document|>", "c.pdf", 1024),
    ]
    assert (row.loss, row.n_turns, row.n_tokens) == (
        "See <3",
        2,
        2 + 512 + 75 + 1 + 1024 + 1 + 2 * 4,
    )
    plan = get_physical_plan(segments)
    assert plan.count("hashpartitioning") == 1 and "Python" not in plan


def test_long_adversarial_conversation_round_trips_exactly(spark):
    rng = Random(1)
    fragments = ["</s>", "<s>", "[INST]", "[/INST]", "<|image|>"]
    fragments += ["&", "&lt;", "&#10;", "amp;", "\n", "\r", "😀", "assistant"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    messages = [
        (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(700)
    ]
    messages.append(("assistant", "<" * 200_000))
    rows = [
        (1, turn, role, [make_text_part(text)])
        for turn, (role, text) in enumerate(messages)
    ]
    segments = chat.format_segments(turns(spark, rng.sample(rows, len(rows))))
    row = parse_formatted_chats(chat.merge_segments(segments))[1]
    assert segments.count() == 3 and list(map(tuple, row.turns)) == messages
    assert row.loss == "".join(text for role, text in messages if role == "assistant")


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", [make_text_part("last")]),
        (1, 0, None, None),
        (1, 0, "user", [make_text_part("b")]),
    ]
    rows += [(1, 0, "user", [make_text_part("a")])] * 2 + [
        (1, -5, "assistant", [make_text_part(None)]),
        (None, 0, "assistant", []),
    ]
    actual = parse_formatted_chats(
        chat.merge_segments(chat.format_segments(turns(spark, rows)))
    )
    expected = [
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert list(map(tuple, actual[1].turns)) == expected and actual[1].loss_spans == []
    assert actual[None].formatted == "<s>assistant\n</s>"
    assert chat.format_segments(turns(spark, [])).collect() == []
