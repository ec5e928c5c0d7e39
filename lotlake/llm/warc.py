"""Indexed WARC archives with random access to records.

Tasks write ``.warc.gz`` files and store each record's offset, length, URL and digest in a Parquet index. Readers select
records by filtering that index. The byte ranges are sorted, and nearby ranges are coalesced into a single read.

Each task attempt writes its own files, and only the index rows of the attempt that Spark commits are kept. Losing an
executor can therefore leave an orphan file, but readers of the index never see missing, duplicate or truncated records.
"""

import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    nullif,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotlake.llm import warc_records
from lotlake.llm.texts import CHUNK_ROWS, chunk_slices
from lotlake.operators.joins import broadcast_if_small
from lotlake.session import ship_package
from lotlake.sources import filesystem, task_files
from lotlake.sources.objects import list_objects

TARGET_FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 1 << 16
MAX_READ_BYTES = 1 << 22
SPLIT_BYTES = 1 << 23

_RECORD_FIELDS = {
    "page_id": "int64",
    "url": "string",
    "record_type": "string",
    "refers_to": "int64",
}
_PAYLOAD_FIELDS = {"payload_bytes": "int64", "payload_digest": "string"}
INDEX_SCHEMA = pa.schema(
    {
        **_RECORD_FIELDS,
        **_PAYLOAD_FIELDS,
        "file": "string",
        "offset": "int64",
        "length": "int64",
    }
)
RECORD_SCHEMA = pa.schema({**_RECORD_FIELDS, **_PAYLOAD_FIELDS, "payload": "binary"})


class WarcArchive:
    """A directory with ``records/*.warc.gz`` and their ``index``, on any filesystem accessible to Spark and Arrow."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        ship_package(spark)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        target_file_bytes: int = TARGET_FILE_BYTES,
        date: datetime | None = None,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``, in files of about ``target_file_bytes``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes a
        response and the others become revisits that refer to it. Rows tied for the largest ID are all responses.
        Null HTML is treated as empty, and a null ID sorts lowest. URLs are percent-encoded as needed for headers, and
        a null URL becomes ``about:blank``. Other columns are ignored. Empty input produces an empty index. The archive
        must not already exist.
        """
        payload = coalesce(col("html").cast("binary"), lit(b""))
        records_df = pages.select(
            col("page_id").cast("long"), "url", payload.alias("payload")
        )
        hashed_df = records_df.withColumn("content", sha2("payload", 256))
        canonical_df = (
            hashed_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url")).alias("last"),
                count("*").alias("copies"),
            )
            .where(col("copies") > 1)
            .select(
                "content",
                col("last.page_id").alias("refers_to"),
                col("last.url").alias("refers_to_url"),
            )
        )
        joined_df = hashed_df.join(broadcast_if_small(canonical_df), "content", "left")
        joined_df = joined_df.withColumn(
            "refers_to", nullif("refers_to", "page_id")
        ).drop("content")
        warc_date = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        index_df = joined_df.mapInArrow(
            partial(_write_files, self.location, warc_date, target_file_bytes),
            from_arrow_schema(INDEX_SCHEMA),
        )
        index_df.write.parquet(f"{self.location}/index")

    def build_index(self) -> None:
        """Index existing ``.warc.gz`` files under ``records``, such as crawler output. The index must not exist yet.

        Each file is streamed once by a single task. Only responses and revisits are indexed; their ``page_id`` is null
        unless ``write`` created them. A corrupt or truncated record fails the job, reporting its file and offset.
        """
        listing_df = list_objects(self.spark, self.location, ["records"]).select(
            col("object_key").alias("file")
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        files_df = listing_df.where(col("file").endswith(".warc.gz")).repartition(
            num_partitions
        )
        index_df = files_df.mapInArrow(
            partial(_index_files, self.location), from_arrow_schema(INDEX_SCHEMA)
        )
        index_df.write.parquet(f"{self.location}/index")

    def index(self) -> DataFrame:
        """Return the index: one row per record with its metadata, ``file``, ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.location}/index"
        )

    def read(self, index_df: DataFrame) -> DataFrame:
        """Read the records referenced by the given index rows, taking all values from the WARC files.

        A revisit has a null ``payload`` but includes its size and digest. A corrupt record fails the job, reporting
        its file and offset.
        """
        ranges_df = index_df.select("file", "offset", "length")
        split_id = floor(col("offset") / SPLIT_BYTES)
        sorted_df = ranges_df.repartition("file", split_id).sortWithinPartitions(
            "file", "offset"
        )
        return sorted_df.mapInArrow(
            partial(_read_ranges, self.location), from_arrow_schema(RECORD_SCHEMA)
        )

    def pages(self, index_df: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the given index rows, reading each payload only once.

        A revisit whose response is not in this archive has a null ``html``.
        """
        requested_df = index_df.select(
            "page_id",
            "url",
            xxhash64(coalesce("refers_to", "page_id"), "payload_digest"),
        )
        requested_df = requested_df.toDF("page_id", "url", "origin")
        join_key = xxhash64("page_id", "payload_digest")
        responses_df = (
            self.index()
            .where(col("record_type") == "response")
            .withColumn("origin", join_key)
        )
        matched_df = responses_df.join(
            requested_df.select("origin").distinct(), "origin"
        ).dropDuplicates(["origin"])
        payloads_df = self.read(matched_df).select(
            join_key.alias("origin"), col("payload").cast("string").alias("html")
        )
        return requested_df.join(payloads_df, "origin", "left").drop("origin")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges into reads of at most ``max_bytes``, with gaps of at most ``max_gap``."""
    range_group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if range_group and (
            offset - sum(range_group[-1]) > max_gap
            or offset + length - range_group[0][0] > max_bytes
        ):
            yield range_group
            range_group = []
        range_group.append((offset, length))
    if range_group:
        yield range_group


def _write_files(
    location: str, date: str, target_file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = task_files.resolve(location)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
    )
    for first_chunk in chunks:
        fs.create_dir(f"{base_path}/records")
        file = f"records/{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(
            f"{base_path}/{file}", compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in chain([first_chunk], chunks):
                entries = []
                for page in chunk.to_pylist():
                    entry, gzip_member = _record(page, date)
                    entries.append(
                        {
                            **entry,
                            "file": file,
                            "offset": offset,
                            "length": len(gzip_member),
                        }
                    )
                    offset += stream.write(gzip_member)
                yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
                if offset >= target_file_bytes:
                    break


def _record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build a page's index entry (without file, offset and length) and its compressed WARC record."""
    payload = page["payload"]
    page_id = page["page_id"]
    refers_to = page["refers_to"]
    digest = warc_records.digest(payload)
    record_type = "response" if refers_to is None else "revisit"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(refers_to, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    entry = {
        "page_id": page_id,
        "url": page["url"],
        "record_type": record_type,
        "refers_to": refers_to,
    }
    return {
        **entry,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }, warc_records.encode(fields, block)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _index_files(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = task_files.resolve(location)
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with fs.open_input_stream(
            f"{base_path}/{file}", compression=None, buffer_size=MAX_READ_BYTES
        ) as stream:
            for entries in batched(_entries(stream, file), CHUNK_ROWS):
                yield pa.RecordBatch.from_pylist(list(entries), INDEX_SCHEMA)


def _entries(stream: pa.NativeFile, file: str) -> Iterator[dict]:
    offset = 0
    try:
        for length, record in warc_records.scan_records(stream):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield {
                    **_extract_index_fields(record),
                    "file": file,
                    "offset": offset,
                    "length": length,
                }
            offset += length
    except (ValueError, zlib.error) as error:
        raise ValueError(f"{file} at offset {offset}: {error}") from error


def _read_ranges(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = task_files.resolve(location)
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for file, file_entries in groupby(entries, itemgetter(0)):
        with fs.open_input_file(f"{base_path}/{file}") as stream:
            for range_group in coalesce_ranges(
                map(itemgetter(1, 2), file_entries), MAX_GAP_BYTES, MAX_READ_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_fetch_records(stream, file, range_group)), RECORD_SCHEMA
                )


def _fetch_records(
    stream: pa.NativeFile, file: str, ranges: Sequence[tuple[int, int]]
) -> Iterator[dict]:
    start = ranges[0][0]
    content = memoryview(stream.read_at(sum(ranges[-1]) - start, start))
    for offset, length in ranges:
        try:
            record = warc_records.decode(content[offset - start :][:length])
            row = _extract_index_fields(record)
            yield {
                **row,
                "payload": record.payload if row["record_type"] == "response" else None,
            }
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{file} at offset {offset}: {error}") from error


def _extract_index_fields(record: warc_records.WarcRecord) -> dict:
    """Extract a record's index metadata.

    For a response, the size and digest are computed from the payload and any declared digest is verified. A revisit
    has no payload, so its declared values are used.
    """
    fields = record.fields
    declared_digest = warc_records.get_declared_digest(record)
    if fields["warc-type"] == "response":
        size = len(record.payload)
        digest = warc_records.digest(record.payload)
        if declared_digest not in (None, digest):
            raise ValueError("the payload does not match its digest")
    else:
        length = record.headers.get("content-length", "")
        size = int(length) if length.isdecimal() else None
        digest = declared_digest
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": digest,
    }
