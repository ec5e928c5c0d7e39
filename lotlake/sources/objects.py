"""List, read and write whole files on the executors, addressed by ``object_key`` relative to a root directory.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers generate their own
file names. Neither behavior suits snapshots. A file's ``version`` changes whenever the file does.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from lotlake.session import ship_package
from lotlake.sources import filesystem, task_files

# Keep batches small: a worker holds several copies of each output batch, and its allocators retain that memory.
BATCH_BYTES = 1024**2
LISTING_BATCH_SIZE = 1024

# Files are staged here and then moved into place, so readers never see a partial file. Each task uses its own
# subdirectory, because file systems serialize concurrent changes to a directory.
INCOMING_DIR = "_incoming"

_LISTING_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "version": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_objects(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Recursively list each file's ``object_key``, ``version`` and ``modified_at``, skipping missing ``folders``."""
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return folders_df.mapInArrow(
        partial(_list_partition, _qualify_root(spark, root)),
        from_arrow_schema(_LISTING_SCHEMA),
    )


def read_objects(df: DataFrame, root: str) -> DataFrame:
    """Add each key's ``body`` and ``found_version``; both are null if the file does not exist."""
    schema = df.withColumns(
        {"found_version": lit(None).cast("string"), "body": lit(None).cast("binary")}
    ).schema
    objects_df = df.mapInArrow(
        partial(_read_partition, _qualify_root(df.sparkSession, root)), schema
    )
    return objects_df.withColumn("body", col("body").cast("string"))


def write_objects(df: DataFrame, root: str) -> DataFrame:
    """Lazily write each ``body`` to its key, and return the rows with ``body`` replaced by the file's ``version``.

    The write is skipped if the body is null or matches the existing file, so tasks are safe to retry.
    """
    schema = df.drop("body").withColumn("version", lit(None).cast("string")).schema
    binary_df = df.withColumn("body", col("body").cast("binary"))
    return binary_df.mapInArrow(
        partial(_write_partition, _qualify_root(df.sparkSession, root)), schema
    )


def _qualify_root(spark: SparkSession, root: str) -> str:
    ship_package(spark)
    return filesystem.qualify_path(spark, root)


def _get_file_version(info: fs.FileInfo) -> str | None:
    return f"{info.mtime_ns}-{info.size}" if info.is_file else None


def _object_path(base_path: str, key: str) -> str:
    if {"", ".", ".."} & set(key.split("/")):
        raise ValueError(f"{key!r} does not name a file inside the lake")
    return f"{base_path}/{key}"


def _read_bytes(arrow_fs: fs.FileSystem, path: str) -> bytes:
    with arrow_fs.open_input_file(path) as file:
        return file.read()


def _list_partition(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = task_files.resolve(root)
    for folder in (
        f"{base_path}/{folder}"
        for batch in batches
        for folder in batch["folder"].to_pylist()
    ):
        if arrow_fs.get_file_info(folder).type == fs.FileType.Directory:
            yield from _listing_to_batches(
                base_path,
                arrow_fs.get_file_info(fs.FileSelector(folder, recursive=True)),
            )


def _listing_to_batches(
    base_path: str, listing: list[fs.FileInfo]
) -> Iterator[pa.RecordBatch]:
    for files in batched(
        (info for info in listing if info.is_file), LISTING_BATCH_SIZE
    ):
        keys = [info.path[len(base_path) + 1 :] for info in files]
        mtimes = [info.mtime_ns // 1000 for info in files]
        yield pa.record_batch(
            [keys, list(map(_get_file_version, files)), mtimes], schema=_LISTING_SCHEMA
        )


def _read_partition(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = task_files.resolve(root)
    for batch in batches:
        start = 0
        buffered_bytes = 0
        versions = []
        bodies = []
        for end, key in enumerate(batch["object_key"].to_pylist(), 1):
            info = arrow_fs.get_file_info(_object_path(base_path, key))
            versions.append(_get_file_version(info))
            bodies.append(_read_bytes(arrow_fs, info.path) if info.is_file else None)
            buffered_bytes += info.size or 0
            if buffered_bytes >= BATCH_BYTES or end == len(batch):
                output_batch = batch[start:end].append_column(
                    "found_version", pa.array(versions, pa.string())
                )
                yield output_batch.append_column("body", pa.array(bodies, pa.binary()))
                start = end
                buffered_bytes = 0
                versions = []
                bodies = []


def _write_partition(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = task_files.resolve(root)
    staging_dir = f"{base_path}/{INCOMING_DIR}/{uuid.uuid4().hex}"
    staging_path = f"{staging_dir}/draft"
    created_dirs = set()

    def write_if_changed(path: str, body: bytes | None) -> str | None:
        info = arrow_fs.get_file_info(path)
        if (
            body is None
            or info.is_file
            and info.size == len(body)
            and _read_bytes(arrow_fs, path) == body
        ):
            return _get_file_version(info)
        for folder in {staging_dir, path.rpartition("/")[0]} - created_dirs:
            arrow_fs.create_dir(folder)
            created_dirs.add(folder)
        with arrow_fs.open_output_stream(staging_path, compression=None) as file:
            file.write(body)
        arrow_fs.move(staging_path, path)
        return _get_file_version(arrow_fs.get_file_info(path))

    for batch in batches:
        versions = [
            write_if_changed(_object_path(base_path, key.as_py()), body.as_py())
            for key, body in zip(batch["object_key"], batch["body"])
        ]
        yield batch.drop_columns("body").append_column(
            "version", pa.array(versions, pa.string())
        )
    if staging_dir in created_dirs:
        arrow_fs.delete_dir(staging_dir)
