"""Two storage backends for bronze snapshots. Both return *snapshot file* rows with these columns:

``object_key``, ``zone_id``, ``landed_at``, ``body``
    The stored object and its metadata.
``source``, ``day``, ``hour``
    Partition values, parsed from the object key and never from the body.
``precedence``
    The file's sort order within its partition. For duplicate carpark records, the later file takes precedence.
"""

import re
import uuid
from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    current_timestamp,
    lit,
    regexp_replace,
    rtrim,
    sha2,
    struct,
    to_json,
    when,
)

from lotlake.functions.clock import format_iso
from lotlake.functions.keys import (
    LakeLayout,
    day_partition_path,
    parse_object_key,
    build_snapshot_key,
    strip_zone_suffix,
    extract_zone_id,
)
from lotlake.operators.joins import broadcast_if_small
from lotlake.schemas import SOURCES
from lotlake.session import checkpoint, checkpoint_and_measure, configure
from lotlake.sources import filesystem
from lotlake.sources.day_table import (
    DayPartitionedTable,
    collect_distinct_days,
    list_partition_days,
)
from lotlake.sources.objects import list_objects, read_objects, write_objects
from lotlake.sources.tables import read_table, stream_options, stream_table

SLOT_KEYS = ["zone_id", "snapshot_timestamp"]

_OBJECT_FIELDS = ["object_key", "zone_id", "landed_at"]
_OBJECT_SCHEMA = "object_key string, zone_id bigint, landed_at timestamp"
_ENTRY_SCHEMA = f"{_OBJECT_SCHEMA}, version string, withdrawn boolean, pack string, recorded_at timestamp"
_PACK_SCHEMA = f"{_OBJECT_SCHEMA}, pack string, body string"

# Success markers and checksum files created by Hadoop writers.
_METADATA_FILE_PATTERN = r"/(?:_SUCCESS|\.[^/]+\.crc)\z"


class SnapshotStore(Protocol):
    """The bronze store interface used by silver jobs."""

    def files(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the snapshot files of both feeds, reading only ``days`` if given."""

    def days(self) -> list[date]:
        """Return the days that may contain snapshot files."""


def filter_snapshot_files(
    objects_df: DataFrame, layout: LakeLayout = LakeLayout()
) -> DataFrame:
    """Keep objects in bronze hour partitions, regardless of file name, and exclude directory markers."""
    precedence = struct(
        strip_zone_suffix("object_key").alias("name"), "zone_id", "landed_at"
    ).alias("precedence")
    return (
        objects_df.select(*_OBJECT_FIELDS, "body", precedence)
        .withColumns(parse_object_key("object_key", layout))
        .where(col("day").isNotNull() & ~col("object_key").endswith("/"))
    )


def from_source(source: str) -> Column:
    """Match one feed's files. Excluding the other feed's default prefix enables Parquet data skipping."""
    (other_source,) = set(SOURCES) - {source}
    return (col("source") == source) & ~col("object_key").startswith(
        f"{LakeLayout().source_folder(other_source)}/"
    )


class ObjectTable:
    """An export of the object store: the ``bronze_files`` table, one row per object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def files(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the snapshot files, pushing ``days`` down to the scan as key prefix filters."""
        objects_df = read_table(self.spark, self.folder, "bronze_files")
        if days is not None:
            predicates = (
                col("object_key").startswith(f"{day_dir}/")
                for day_dir in _day_folders(days, LakeLayout())
            )
            objects_df = objects_df.where(reduce(or_, predicates, lit(False)))
        return filter_snapshot_files(objects_df)

    def days(self) -> list[date]:
        """Return the days that have snapshot files."""
        return collect_distinct_days(self.files())

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream snapshot files as they are added to the table."""
        return filter_snapshot_files(
            stream_table(self.spark, self.folder, "bronze_files", files_per_batch)
        )


class BronzeLake:
    """One file per snapshot under ``<lake>/level=bronze/source=S/year=YYYY/month=MM/day=DD/hour=HH``.

    Every file there is a snapshot, whoever wrote it and whatever its name or size. A *journal* adds what a file
    cannot tell: its zone and landing time, that it was withdrawn, or that a *pack* now holds it. Without an entry for
    its present version, a file has the zone in its name (``_z<zone>``, else 0) and landed when it was last modified.
    No snapshot file is ever deleted here: ``retired`` lists those that the storage's expiry rule may take.
    """

    def __init__(
        self, spark: SparkSession, lake: str, layout: LakeLayout = LakeLayout()
    ):
        self.spark = configure(spark)
        self.lake = lake
        self.layout = layout
        self.journal = DayPartitionedTable(
            spark, f"{lake}/level=control/{layout.bronze_level}_journal", _ENTRY_SCHEMA
        )
        compacted_dir = f"{lake}/level={layout.bronze_level}_packed"
        self.packs = {
            source: DayPartitionedTable(
                spark, f"{compacted_dir}/source={source}", _PACK_SCHEMA
            )
            for source in SOURCES
        }

    def days(self) -> list[date]:
        """Return the days that have a partition directory, without listing any files."""
        return sorted(self._loose_days() | self._packed_days())

    def files(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the snapshot files, flagging compacted ones as ``packed``. Lists only the partitions for ``days``."""
        return self._files(self.days() if days is None else list(days), lit(True))

    def find(self, object_key: str) -> DataFrame:
        """Look up a snapshot file by object key, such as silver's ``source_filepath``."""
        match = re.search(r"/year=(\d{4})/month=(\d\d)/day=(\d\d)/", object_key)
        return self._files(
            [date(*map(int, match.groups()))] if match else [],
            col("object_key") == object_key,
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream snapshot files from the journal. Replaced files are re-emitted; soft-deleted files have a null body.

        Files added by external writers while the stream is running appear after the next ``announce``.
        """
        self.announce()
        filesystem.make_folder(self.spark, self.journal.root)
        reader = self.spark.readStream.schema(_ENTRY_SCHEMA).options(
            **stream_options(files_per_batch)
        )
        entries_df = reader.option("recursiveFileLookup", "true").parquet(
            self.journal.root
        )
        objects_df = read_objects(
            self._spread(entries_df.where(col("pack").isNull())), self.lake
        )
        # Skip files modified since the entry was written; a later entry will emit the new version.
        current_df = objects_df.where(
            col("withdrawn") | (col("found_version") == col("version"))
        )
        return filter_snapshot_files(
            current_df.withColumn("body", when(~col("withdrawn"), col("body"))),
            self.layout,
        )

    def land(
        self, source: str, snapshots_df: DataFrame, slots_df: DataFrame | None = None
    ) -> None:
        """Write each snapshot's envelope to a deterministic key based on its source, slot and zone.

        Other files are not modified. ``slots_df`` may list unique (``zone_id``, ``snapshot_timestamp``) pairs;
        existing files for any of those pairs that are missing from ``snapshots_df`` are soft-deleted.
        """
        envelopes_df = snapshots_df.select(
            *SLOT_KEYS, _build_envelope(source).alias("body")
        )
        if slots_df is not None:
            envelopes_df = envelopes_df.join(slots_df, SLOT_KEYS, "full")
        key = build_snapshot_key(source, self.layout).alias("object_key")
        now = current_timestamp().alias("landed_at")
        self._store(envelopes_df.select(key, "zone_id", now, "body"))

    def copy_in(self, files_df: DataFrame) -> None:
        """Copy snapshot files from another store, preserving hour partition, name, zone and landing time."""
        self._store(
            files_df.select(
                self.own_key().alias("object_key"), "zone_id", "landed_at", "body"
            )
        )

    def own_key(self) -> Column:
        """Return the destination key that ``copy_in`` uses for a snapshot file."""
        prefix = coalesce(
            *(
                when(col("source") == name, self.layout.source_folder(name))
                for name in SOURCES
            )
        )
        return concat(prefix, regexp_replace("object_key", "^[^/]+/[^/]+", ""))

    def announce(self, days: Iterable[date] | None = None) -> None:
        """Record externally added or modified files in the journal so that streams pick them up."""
        self._record(self._loose_entries(days).where(~col("recorded")))

    def compact(self, days: Iterable[date] | None = None) -> None:
        """Compact individual files for ``days`` into a few large ones. Defaults to all but the latest day with files.

        A file is retired only after its copy is read back and verified by checksum. Unverified copies are ignored,
        so an interrupted run cannot lose or duplicate a snapshot. Late-arriving files go into a new compaction
        batch; existing batches are never rewritten.
        """
        entries_df = checkpoint(self._loose_entries(days).where(~col("withdrawn")))
        self._record(entries_df.where(~col("recorded")))
        parsed_df = entries_df.withColumns(parse_object_key("object_key", self.layout))
        target_days = collect_distinct_days(parsed_df)[: -1 if days is None else None]
        uncompacted_df = parsed_df.where(
            col("pack").isNull() & col("day").isin(target_days)
        )
        pack_id = lit(uuid.uuid4().hex)
        for source, table in self.packs.items():
            table.append(
                read_objects(
                    uncompacted_df.where(col("source") == source), self.lake
                ).withColumn("pack", pack_id)
            )

        digest = sha2("body", 256).alias("digest")
        copies_df = (
            self._packed(target_days)
            .where(col("pack") == pack_id)
            .select("object_key", digest)
        )
        originals_df = read_objects(uncompacted_df, self.lake).where(
            col("found_version") == col("version")
        )
        verified_df = originals_df.select(*entries_df.columns, digest).join(
            copies_df, ["object_key", "digest"], "semi"
        )
        self._record(verified_df.withColumn("pack", pack_id))

    def retired(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the ``object_key`` of each compacted or soft-deleted file that still exists but is no longer read."""
        is_retired = col("withdrawn") | col("pack").isNotNull()
        return (
            self._loose_entries(days)
            .where(col("present") & is_retired)
            .select("object_key")
        )

    def _loose_days(self) -> set[date]:
        roots = (
            f"{self.lake}/{self.layout.source_folder(source)}" for source in SOURCES
        )
        return {day for root in roots for day in list_partition_days(self.spark, root)}

    def _packed_days(self) -> set[date]:
        return {day for table in self.packs.values() for day in table.days()}

    def _loose_entries(self, days: Iterable[date] | None) -> DataFrame:
        return self._entries(list(self._loose_days() if days is None else days))

    def _files(self, days: list[date], predicate: Column) -> DataFrame:
        entries_df = self._entries(days).where(predicate & ~col("withdrawn"))
        uncompacted_df = read_objects(
            entries_df.where(col("pack").isNull()).select(_OBJECT_FIELDS), self.lake
        )
        files_df = filter_snapshot_files(
            uncompacted_df.where(col("body").isNotNull()), self.layout
        ).withColumn("packed", lit(False))
        if self._packed_days().isdisjoint(days):
            return files_df
        # Few copies are superseded, so a broadcast anti join on their keys avoids shuffling the bodies.
        copies_df = self._packed(days).where(predicate)
        join_keys = ["object_key", "pack"]
        superseded_df = broadcast_if_small(
            copies_df.select(join_keys).join(entries_df, join_keys, "anti")
        )
        compacted_df = filter_snapshot_files(
            copies_df.join(superseded_df, join_keys, "anti"), self.layout
        )
        return files_df.unionByName(compacted_df.withColumn("packed", lit(True)))

    def _entries(self, days: list[date]) -> DataFrame:
        """Return each key's current state, with flags for ``recorded`` in the journal and ``present`` in storage."""
        hour_dirs = [
            f"{day_dir}/hour={hour:02d}"
            for day_dir in _day_folders(days, self.layout)
            for hour in range(24)
        ]
        listing_df = list_objects(self.spark, self.lake, hour_dirs).where(
            ~col("object_key").rlike(_METADATA_FILE_PATTERN)
        )
        entry, version = col("entry"), col("version")
        is_recorded = entry.isNotNull() & (
            version.isNull() | (version == entry["version"])
        )
        return (
            self._spread(
                listing_df.unionByName(self._history(days), allowMissingColumns=True)
            )
            .groupBy("object_key")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("version", "modified_at", "entry")
                )
            )
            .where(version.isNotNull() | entry["pack"].isNotNull())
            .select(
                "object_key",
                coalesce(entry["zone_id"], extract_zone_id("object_key")).alias(
                    "zone_id"
                ),
                when(is_recorded, entry["landed_at"])
                .otherwise(col("modified_at"))
                .alias("landed_at"),
                version,
                (is_recorded & entry["withdrawn"]).alias("withdrawn"),
                when(is_recorded, entry["pack"]).alias("pack"),
                is_recorded.alias("recorded"),
                version.isNotNull().alias("present"),
            )
        )

    def _history(self, days: list[date]) -> DataFrame:
        """Return journal entries as structs that sort by ``recorded_at``, so ``max`` gives a key's latest entry."""
        entry = struct(
            "recorded_at", "version", "withdrawn", "pack", "zone_id", "landed_at"
        ).alias("entry")
        return self.journal.read(days).select("object_key", entry)

    def _store(self, objects_df: DataFrame) -> None:
        """Write objects with a non-null body, soft-delete the rest, and record any changes in the journal."""
        written_df = write_objects(
            objects_df.withColumn("withdrawn", col("body").isNull()), self.lake
        )
        affected_days = []
        if self.journal.days():
            written_df, affected_days = checkpoint_and_measure(
                written_df, collect_set(self._day())
            )
        latest_entries_df = (
            self._history(affected_days)
            .groupBy("object_key")
            .agg(F.max("entry").alias("entry"))
        )
        is_same_version = col("version").eqNullSafe(col("entry.version"))
        is_same_state = col("entry").isNull() | (
            col("withdrawn") == col("entry.withdrawn")
        )
        changed_df = written_df.join(latest_entries_df, "object_key", "left").where(
            ~(is_same_version & is_same_state)
        )
        self._record(changed_df.withColumn("pack", lit(None).cast("string")))

    def _record(self, entries_df: DataFrame) -> None:
        self.journal.append(
            entries_df.withColumns(
                {"day": self._day(), "recorded_at": current_timestamp()}
            )
        )

    def _day(self) -> Column:
        return parse_object_key("object_key", self.layout)["day"]

    def _packed(self, days: list[date]) -> DataFrame:
        return reduce(
            DataFrame.union, (table.read(days) for table in self.packs.values())
        )

    def _spread(self, keys_df: DataFrame) -> DataFrame:
        """Repartition by key with a fixed count to prevent AQE coalescing, as small keys refer to large files."""
        return keys_df.repartition(
            self.spark.sparkContext.defaultParallelism, "object_key"
        )


def _build_envelope(source: str) -> Column:
    header = struct(
        format_iso("snapshot_timestamp").alias("timestamp"),
        lit(source).alias("source"),
        format_iso("poll_start").alias("poll_start"),
        format_iso("poll_end").alias("poll_end"),
        "pages",
        "records_count",
    )
    return concat(
        rtrim(to_json(header), lit("}")), lit(',"value":'), "records", lit("}")
    )


def _day_folders(days: Iterable[date], layout: LakeLayout) -> list[str]:
    return [
        f"{layout.source_folder(source)}/{day_partition_path(day)}"
        for day in sorted(set(days))
        for source in SOURCES
    ]
