"""Predefined queries over a directory of corpus tables, with equivalent DuckDB SQL where possible.

Queries that train a model hold out a fixed fold of the documents, so their output can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from lotlake.llm.decontamination import find_leaks
from lotlake.llm.jaccard_join import find_near_duplicate_groups
from lotlake.llm.language_id import train_language_identifier
from lotlake.llm.lm_scoring import train_language_model
from lotlake.llm.neighbours import NeighbourIndex
from lotlake.llm.packing import pack_documents
from lotlake.llm.pretokens import TokenizerFile
from lotlake.llm.token_counts import with_token_counts
from lotlake.llm.toxicity import THRESHOLD, train_toxicity_model
from lotlake.llm.warc import WarcArchive
from lotlake.operators.joins import broadcast_if_small
from lotlake.session import new_workspace_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
QUERY_EVERY = 20
NEIGHBOURS = 20


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def with_toxic_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of each labelled document."""
    valid_labels = broadcast_if_small(labels.select("doc_id", "toxic").dropna())
    return (
        documents.select("doc_id", "text")
        .join(valid_labels, "doc_id")
        .select("text", "toxic")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the corpus and a unigram baseline."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 7)
    scores = train_language_model(documents.where(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, sf_dir, "documents"),
        TokenizerFile.read(PACKING_TOKENIZER),
        END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, using a model trained on 3/4 of the labels."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        with_toxic_labels(
            documents, read_corpus_table(spark, sf_dir, "labels").where(~held_out)
        )
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting the matched item and its position."""
    return find_leaks(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language family, using a model trained on 2/3 of the corpus."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = train_language_identifier(documents.where(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds ``TOKEN_LIMIT``."""
    token_counts = with_token_counts(
        read_corpus_table(spark, sf_dir, "documents"),
        TokenizerFile.read(COUNTING_TOKENIZER),
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every twentieth embedding."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, with duplicates as revisit records, and read back each record's metadata."""
    archive = WarcArchive(spark, new_workspace_path(spark, "warc"))
    archive.write(read_corpus_table(spark, sf_dir, "pages"))
    records = archive.read(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


_WORDS_SQL = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
)"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_WORDS_SQL},
sets AS (
    SELECT doc_id, CASE WHEN len(w) = 0 THEN [] ELSE list_distinct(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
    )) END AS shingles FROM words
),
postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.one
),
components AS (SELECT doc_id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size FROM sets JOIN components USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31), 1
       )), '') AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
