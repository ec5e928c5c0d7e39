"""Tests for the built-in corpus queries on sample tables and the pipeline on synthetic cases."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotlake.llm import queries
from lotlake.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from lotlake.session import stage
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "score": "string"}
)


def write_corpus(
    corpus_dir,
    texts: list[tuple[str | None, str | None]],
    toxic_labels: dict[int, int],
    items: list[str],
) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang, "score": "extra"}
        for doc_id, (text, lang) in enumerate(texts)
    ]
    labels = {
        "doc_id": pa.array(toxic_labels, pa.int64()),
        "toxic": pa.array(toxic_labels.values(), pa.int32()),
    }
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.archived_pages])
def test_matches_sql(spark, sample_dir, query):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(
            connection.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        )
    assert_same_rows(query(spark, sample_dir), expected)


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    rows = predictions_df.join(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 300 and sum(
        row.lang_pred == row.lang for row in rows
    ) > 0.98 * len(rows)


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_LIMIT, 0], ids=["broadcast", "shuffled"]
)
def test_each_stage_drops_only_its_target_rows(spark, tmp_path, configured, limit):
    configured({BROADCAST_LIMIT_SETTING: limit})
    if not limit:
        configured({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    rng = Random(1)
    benchmark_item = generate_text(rng, 4)
    clean_rows = [
        (generate_text(rng, 12, language), language) for language in ["en", "es"] * 60
    ] + [(generate_text(rng, 9), None)]
    bad_rows_by_stage = {
        "language_id": [(None, "en"), ("", None), ("1234 !!", "es")],
        "toxicity": [
            (f"{generate_text(rng, 4)} Zorbo! {generate_text(rng, 4)}", "en")
            for _ in range(20)
        ],
        "near_duplicates": [clean_rows[0], (clean_rows[1][0] + " Ra que.", "es")],
        "decontamination": [
            (f"{generate_text(rng, 9)} {benchmark_item} {generate_text(rng, 9)}", "en")
        ],
    }
    texts = clean_rows + [row for rows in bad_rows_by_stage.values() for row in rows]
    toxic_labels = {
        doc_id: int(row in bad_rows_by_stage["toxicity"])
        for doc_id, row in enumerate(texts)
        if doc_id % 4
    }
    corpus_dir = write_corpus(tmp_path, texts, toxic_labels, [benchmark_item])

    docs_df, next_bad_id = queries.read_corpus_table(
        spark, corpus_dir, "documents"
    ), len(clean_rows)
    for name, apply_stage in corpus_pipeline.STAGES:
        docs_df = stage(apply_stage(spark, docs_df, corpus_dir))
        next_bad_id += len(bad_rows_by_stage.get(name, []))
        assert {row.doc_id for row in docs_df.collect()} == {
            *range(len(clean_rows)),
            *range(next_bad_id, len(texts)),
        }
        assert name == "packing" or docs_df.columns == DOCUMENTS_SCHEMA.names


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).collect() == []
    )
