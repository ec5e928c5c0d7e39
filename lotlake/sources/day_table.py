"""Parquet tables partitioned into ``year=YYYY/month=MM/day=DD`` directories."""

import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    make_date,
    regexp_replace,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from lotlake.functions.keys import (
    day_partition_path,
    day_partition_columns,
    pad_two_digits,
)
from lotlake.operators.sizing import estimate_sort_partitions
from lotlake.session import configure
from lotlake.sources import filesystem
from lotlake.sources.tables import create_empty_df

# A day, or a tuple of a day and its leading subpartition values.
Partition = date | tuple

# A DataFrame to write and its estimated row count, if known.
WriteStep = tuple[DataFrame, int | None]

STAGING_DIR = "_drafts"
_SWAP_MANIFEST = "_swap.json"
_SWAPPED_MARKER = "_swapped"

# These settings make each scan task read exactly one whole file.
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class UnfinishedSwapError(RuntimeError):
    """A partition is partially replaced. Its writer is either still running, or was interrupted and must be rerun."""


class DayPartitionedTable:
    """A zstd Parquet table that is read and overwritten by partition, with one writer at a time.

    Input and output DataFrames have a ``day`` date column in addition to ``schema``. ``subfolders`` names integer
    columns that subpartition each day. With ``order_by``, every file holds one sorted range of those columns.
    Otherwise a rebalance limits the file count; disable ``regroup`` if each task already writes to few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        subfolders: Sequence[str] = (),
        order_by: Sequence[str] = (),
        regroup: bool = True,
    ):
        self.spark = configure(spark)
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.subfolders = list(subfolders)
        self.order_by = list(order_by)
        self.regroup = regroup
        self._folder_columns = ["year", "month", "day", *subfolders]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or list and read only the given partitions. Missing partitions are treated as empty."""
        folders = (
            [""] if partitions is None else sorted(set(map(self._folder, partitions)))
        )
        for manifest in self._open_swaps().values():
            for folder, old_size in manifest["old_sizes"].items():
                is_requested = any(
                    folder.startswith(other) or other.startswith(folder)
                    for other in folders
                )
                if (
                    is_requested
                    and filesystem.get_folder_size(self.spark, f"{self.root}/{folder}")
                    != old_size
                ):
                    raise UnfinishedSwapError(
                        f"{self.root}/{folder} is being replaced; if its job stopped, rerun it"
                    )
        return self._scan(self.spark, self.root, folders)

    def read_for_update(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Complete any interrupted swaps, then ``read``. Intended for the table's writer."""
        self.finish_swaps()
        return self.read(partitions)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        row_count: int | None = None,
    ) -> list[tuple]:
        """Overwrite every partition present in ``df``, and return those partitions as tuples.

        Those listed in ``partitions`` are overwritten even if ``df`` has no rows for them. Data is staged first, so
        a failure during staging changes nothing. A manifest is written before the swap, and staged data is kept
        until it completes. If the swap is interrupted, reads of affected partitions fail until the next write
        completes it. Given a ``row_count``, an ordered table sizes its ranges so that each can be sorted in memory.
        """
        return self.replace_in_steps([(df, row_count)], partitions)

    def replace_in_steps(
        self, steps: Iterable[WriteStep], partitions: Iterable[Partition] = ()
    ) -> list[tuple]:
        """Like ``replace``, but stage each step in turn and swap them in together. Steps must not share partitions."""
        self.finish_swaps()
        staging_dir, written_partitions = self._write_draft(steps)
        filled = list(map(self._folder, written_partitions))
        folders = sorted({*filled, *map(self._folder, partitions)})
        old_sizes = {
            folder: filesystem.get_folder_size(self.spark, f"{self.root}/{folder}")
            for folder in folders
        }
        filesystem.create_control_file(
            self.spark,
            f"{staging_dir}/{_SWAP_MANIFEST}",
            {"filled": filled, "old_sizes": old_sizes},
        )
        self._swap_in(staging_dir, filled, old_sizes)
        filesystem.remove(self.spark, f"{staging_dir}/{_SWAP_MANIFEST}")
        filesystem.remove(self.spark, staging_dir)
        return written_partitions

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, each of which appears atomically. Safe for concurrent writers."""
        staging_dir, written_partitions = self._write_draft([(df, None)])
        for folder in map(self._folder, written_partitions):
            filesystem.move_files(
                self.spark, f"{staging_dir}/{folder}", f"{self.root}/{folder}"
            )
        filesystem.remove(self.spark, staging_dir)

    def finish_swaps(self) -> None:
        """Complete interrupted swaps from their staging directories, leaving cleanup to the storage lifecycle policy."""
        for staging_dir, manifest in self._open_swaps().items():
            self._swap_in(staging_dir, **manifest)
            filesystem.create(self.spark, f"{staging_dir}/{_SWAPPED_MARKER}", b"")

    def days(self) -> list[date]:
        """Return the days that have a partition directory."""
        return list_partition_days(self.spark, self.root)

    def stamps(self) -> dict[date, int]:
        """Return a fingerprint per day with files, which changes whenever they do. Only file metadata is read."""
        day_paths = list(map(self.path, self.days()))
        if not day_paths:
            return {}
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(day_paths)
        )
        day = regexp_replace(
            "path", r".*/year=(\d+)/month=(\d+)/day=(\d+)/.*", "$1-$2-$3"
        ).cast("date")
        path_suffix = substring_index("path", "/day=", -1)
        return dict(
            files_df.groupBy(day)
            .agg(bit_xor(xxhash64(path_suffix, "length", "modificationTime")))
            .collect()
        )

    def path(self, partition: Partition) -> str:
        """Return the directory path of a partition."""
        return f"{self.root}/{self._folder(partition)}"

    def _folder(self, partition: Partition) -> str:
        day, *subpartition_values = (
            (partition,) if isinstance(partition, date) else partition
        )
        return "/".join(
            [
                day_partition_path(day),
                *(
                    f"{name}={value:02d}"
                    for name, value in zip(self.subfolders, subpartition_values)
                ),
            ]
        )

    def _scan(
        self, spark: SparkSession, root: str, folders: Iterable[str]
    ) -> DataFrame:
        paths = filesystem.filter_existing_paths(
            spark, (f"{root}/{folder}" for folder in folders)
        )
        read_schema = StructType(
            [
                *self.schema,
                *(StructField(name, IntegerType()) for name in self._folder_columns),
            ]
        )
        reader = spark.read.schema(read_schema).option("basePath", root)
        df = reader.parquet(*paths) if paths else create_empty_df(spark, read_schema)
        return df.select(
            *self.schema.names,
            make_date("year", "month", "day").alias("day"),
            *self.subfolders,
        )

    def _write_draft(self, steps: Iterable[WriteStep]) -> tuple[str, list[tuple]]:
        staging_dir = f"{self.root}/{STAGING_DIR}/{uuid.uuid4().hex}"
        return staging_dir, sorted(
            partition
            for step in steps
            for partition in self._add_to_draft(staging_dir, *step)
        )

    def _add_to_draft(
        self, staging_dir: str, df: DataFrame, row_count: int | None
    ) -> list[tuple]:
        """Stage ``df`` by date, then move the files into the final layout to avoid a costly sort by directory names."""
        partition_cols = ["day", *self.subfolders]
        temp_dir = f"{staging_dir}/_{uuid.uuid4().hex}"
        observation = Observation()
        (
            self._deal(self._stored(df), row_count)
            .observe(
                observation, collect_set(struct(*partition_cols)).alias("partitions")
            )
            .sortWithinPartitions(*partition_cols, *self.order_by)
            .write.parquet(temp_dir, partitionBy=partition_cols, compression="zstd")
        )
        partitions = list(map(tuple, observation.get["partitions"]))
        for partition in partitions:
            folder = "/".join(
                f"{name}={value}" for name, value in zip(partition_cols, partition)
            )
            filesystem.move_files(
                self.spark,
                f"{temp_dir}/{folder}",
                f"{staging_dir}/{self._folder(partition)}",
            )
        return partitions

    def _stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, "day", *self.subfolders)

    def _deal(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        partition_cols = ["day", *self.subfolders]
        if not self.order_by:
            return df.hint("rebalance", *partition_cols) if self.regroup else df
        num_partitions = estimate_sort_partitions(self.spark, row_count or 0)
        if num_partitions > self.spark.sparkContext.defaultParallelism:
            return df.repartitionByRange(
                num_partitions, *partition_cols, *self.order_by
            )
        # Omit the partition count so that AQE can coalesce small inputs into fewer files.
        return df.repartitionByRange(*partition_cols, *self.order_by)

    def _swap_in(
        self, staging_dir: str, filled: list[str], old_sizes: dict[str, int | None]
    ) -> None:
        """Overwrite existing partitions with Spark and move staged files into new ones. Each step is idempotent."""
        existing_folders = {
            folder for folder, size in old_sizes.items() if size is not None
        }
        if folders_to_overwrite := sorted(existing_folders.intersection(filled)):
            self._overwrite(staging_dir, folders_to_overwrite)
        for folder in sorted(existing_folders.difference(filled)):
            create_empty_df(self.spark, self.schema).write.parquet(
                f"{self.root}/{folder}", "overwrite", compression="zstd"
            )
        for folder in sorted(set(filled) - existing_folders):
            filesystem.move_files(
                self.spark, f"{staging_dir}/{folder}", f"{self.root}/{folder}"
            )

    def _overwrite(self, staging_dir: str, folders: list[str]) -> None:
        """Overwrite partitions from staging. Ordered tables copy their already sorted files without a shuffle."""
        if self.order_by:
            df = self._stored(
                self._scan(
                    _create_file_per_task_session(self.spark), staging_dir, folders
                )
            )
        else:
            df = self._deal(self._stored(self._scan(self.spark, staging_dir, folders)))
        (
            df.withColumns(
                {
                    **day_partition_columns(),
                    **{name: pad_two_digits(name) for name in self.subfolders},
                }
            )
            .sortWithinPartitions(*self._folder_columns, *self.order_by)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.root,
                mode="overwrite",
                partitionBy=self._folder_columns,
                compression="zstd",
            )
        )

    def _open_swaps(self) -> dict[str, dict]:
        manifests = filesystem.read_control_files(
            self.spark, f"{self.root}/{STAGING_DIR}/*/{_SWAP_MANIFEST}"
        )
        swaps = {
            path.rpartition("/")[0]: manifest for path, manifest in manifests.items()
        }
        markers = filesystem.filter_existing_paths(
            self.spark, (f"{staging_dir}/{_SWAPPED_MARKER}" for staging_dir in swaps)
        )
        return {
            staging_dir: manifest
            for staging_dir, manifest in swaps.items()
            if f"{staging_dir}/{_SWAPPED_MARKER}" not in markers
        }


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the sorted distinct ``day`` values. The result is bounded by the date range, not the data volume."""
    return sorted(row.day for row in df.select("day").distinct().collect())


def list_partition_days(spark: SparkSession, root: str) -> list[date]:
    """Return the valid dates that have a partition directory under ``root``, without listing data files."""
    days = set()
    for folder in filesystem.glob_paths(spark, f"{root}/year=*/month=*/day=*"):
        with suppress(ValueError):
            days.add(
                datetime.strptime(
                    folder[folder.rindex("year=") :], "year=%Y/month=%m/day=%d"
                ).date()
            )
    return sorted(days)


def _create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Create a session configured like ``spark`` that reads one file per task, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _FILE_PER_TASK_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
