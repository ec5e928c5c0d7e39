"""Builders for small test corpora. All words, insults, chats and pages in these tests are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ["th", "ing", "wh", "ea", "sh", "er", "st"],
    "de": ["sch", "ung", "ei", "ü", "cht", "er", "st"],
    "es": ["ción", "ado", "ll", "ñ", "os", "ra", "que"],
    "pt": ["ção", "ado", "lh", "nh", "os", "ra", "que"],
    "xx": ["жи", "ко", "ля"],
}

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row score n_tokens label node size id start text_hash identity content".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's  they'LL\r\n\r\n 'S a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "İ, ΟΔΟΣ. क़! e\u0301 \u0301 a\u00a0  b\u3000c \x85d\x1c \x1ce\x00 12½,5 广场。😀\u180e  f",
    "z" * 5000,
]


def words(rng: Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: Random, num_sentences: int, language: str = "en") -> str:
    sentences = (words(rng, rng.randint(4, 12), language) for _ in range(num_sentences))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def table(
    spark: SparkSession, rows: list[tuple], **column_types: str | pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_types
        }
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return table(
        spark, list(zip(ids or range(len(texts)), texts)), doc_id="int64", text="string"
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
