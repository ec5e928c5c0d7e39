"""Weekly profile statistics, updated incrementally from each silver load without reaggregating history."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    floor,
    pmod,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)

from lotlake.functions.clock import (
    HOUR,
    LOCAL_OFFSET,
    HOURS_PER_WEEK,
    utc_day,
    week_hour,
    weekday_and_hour,
)
from lotlake.functions.numeric import zero_below
from lotlake.operators.joins import broadcast_if_small
from lotlake.schemas import SERIES_KEYS
from lotlake.session import checkpoint, checkpoint_and_measure
from lotlake.sources.day_table import DayPartitionedTable, collect_distinct_days
from lotlake.sources.silver_lake import SilverLake
from lotlake.sources.versioned_table import Progress, VersionedTable

NEGLIGIBLE_VARIANCE = 1e-9

# Split squares into high and low halves of this many bits to sum them exactly without overflow.
_HALF_BITS = 31

_KEY = [*SERIES_KEYS, "week_hour"]
_BATCH_KEY = ["day", "last_load"]
_SUM_COLUMNS = ["n", "total", "squares_high", "squares_low"]
_MERGE_FUNCTIONS = {
    **dict.fromkeys(_SUM_COLUMNS, F.sum),
    "low": F.min,
    "high": F.max,
    "last_load": F.max,
}
_MOMENTS_SCHEMA = (
    "carpark_id string, lot_type string, week_hour int, n bigint, total bigint, squares_high bigint, "
    "squares_low bigint, low int, high int, last_load timestamp"
)
_MANIFEST_SCHEMA = "day date, last_load timestamp, utc_weekday bigint, digest bigint"


class IncrementalWeeklyStats:
    """Available-lot statistics per series and hour of the week, stored as mergeable moments.

    A *load* is the set of rows sharing an ingestion timestamp. Partial aggregates are stored per day and load, and a
    manifest of those already merged is committed atomically with the weekly table. Each is therefore counted exactly
    once, even if the job is interrupted. A rebuilt day is retracted by merging the remaining partial aggregates for
    its weekday again, without reading silver.
    """

    def __init__(self, spark: SparkSession, lake: str):
        root = f"{lake}/level=gold/incremental_week"
        self.table = VersionedTable(
            spark, f"{root}/week", _MOMENTS_SCHEMA, ledger_schema=_MANIFEST_SCHEMA
        )
        self.parts = DayPartitionedTable(spark, f"{root}/parts", _MOMENTS_SCHEMA)
        self._stamps = Progress(spark, f"{root}/stamps")

    def add_loads(
        self, silver_df: DataFrame, backlog_until: datetime | None = None
    ) -> None:
        """Merge new (day, load) batches: loads before ``backlog_until`` in one commit, then each later load in order.

        Previously merged batches are retained whether or not they appear in the input.
        """
        merged_df = broadcast_if_small(
            self.table.ledger().select(_BATCH_KEY).distinct()
        )
        incoming_df = _compute_moments(
            silver_df.withColumn("day", utc_day("snapshot_timestamp"))
        )
        new_df, days = checkpoint_and_measure(
            incoming_df.join(merged_df, _BATCH_KEY, "anti"), collect_set("day")
        )
        self.parts.replace(
            new_df.unionByName(
                self.parts.read_for_update(days).join(merged_df, _BATCH_KEY, "semi")
            )
        )
        self._merge_waiting(checkpoint(_build_manifest(new_df)), backlog_until)

    def refresh(
        self, silver: SilverLake, backlog_until: datetime | None = None
    ) -> None:
        """Refresh from a silver lake, reading only new or changed day partitions.

        A changed day replaces its previous contribution. Days deleted from silver, e.g. by retention, remain counted.
        """
        fingerprints = {
            str(day): fingerprint for day, fingerprint in silver.stamps().items()
        }
        changed_days = [
            date.fromisoformat(day)
            for day, _ in fingerprints.items() - self._stamps.read(default={}).items()
        ]
        if changed_days:
            self.parts.replace(
                _compute_moments(silver.read(changed_days)), changed_days
            )
            manifest_df = checkpoint(_build_manifest(self.parts.read(changed_days)))
            self._take_out(
                self.table.ledger()
                .where(col("day").isin(changed_days))
                .subtract(manifest_df)
            )
            self._merge_waiting(
                checkpoint(manifest_df.subtract(self.table.ledger())), backlog_until
            )
            self._stamps.write(fingerprints)

    def applied_loads(self) -> DataFrame:
        """Return the ``ingestion_timestamp`` of each load merged into the table."""
        return (
            self.table.ledger()
            .select(col("last_load").alias("ingestion_timestamp"))
            .distinct()
        )

    def read(self) -> DataFrame:
        """Return the current statistics."""
        n, total, high, low = (col(name).cast("decimal(38)") for name in _SUM_COLUMNS)
        variance = (
            (n * (high * 2**_HALF_BITS + low) - total * total).cast("double")
            / col("n")
            / col("n")
        )
        return self.table.read().select(
            *SERIES_KEYS,
            *weekday_and_hour(),
            "n",
            (col("total") / col("n")).alias("mean_lots"),
            col("low").alias("min_lots"),
            col("high").alias("max_lots"),
            zero_below(variance, NEGLIGIBLE_VARIANCE).alias("variance_lots"),
            "last_load",
        )

    def _merge_waiting(
        self, pending_df: DataFrame, backlog_until: datetime | None
    ) -> None:
        """Merge the partial aggregates of pending manifest entries: one commit for the backlog, one per later load."""
        load_time = col("last_load")
        step = when(
            load_time >= (backlog_until or datetime.fromtimestamp(0, UTC)),
            unix_micros(load_time),
        )
        for micros, days in (
            pending_df.groupBy(step.alias("step"))
            .agg(collect_set("day"))
            .orderBy("step")
            .collect()
        ):
            entries_df = pending_df.where(step.eqNullSafe(micros))
            partials_df = self.parts.read(days).where(step.eqNullSafe(micros))
            moments_df = self.table.read().unionByName(
                _filter_by_manifest(partials_df, entries_df)
            )
            self.table.commit(
                _merge_moments(moments_df), ledger=self.table.ledger().union(entries_df)
            )

    def _take_out(self, stale_df: DataFrame) -> None:
        """Retract stale manifest entries by recomputing their weekdays, since min and max cannot be subtracted."""
        stale_df, weekdays = checkpoint_and_measure(
            stale_df, collect_set("utc_weekday")
        )
        if weekdays:
            manifest_df = checkpoint(self.table.ledger().subtract(stale_df))
            entries_df = manifest_df.where(col("utc_weekday").isin(weekdays))
            rebuilt_df = _merge_moments(
                _filter_by_manifest(
                    self.parts.read(collect_distinct_days(entries_df)), entries_df
                )
            )
            self.table.commit(
                self.table.read()
                .where(~_utc_weekday().isin(weekdays))
                .union(rebuilt_df),
                ledger=manifest_df,
            )


def _compute_moments(silver_df: DataFrame) -> DataFrame:
    lots = col("lots_available")
    square = lots.cast("bigint") * lots
    group_keys = [*SERIES_KEYS, week_hour("snapshot_timestamp").alias("week_hour")]
    return silver_df.groupBy(
        *group_keys, "day", col("ingestion_timestamp").alias("last_load")
    ).agg(
        count("*").alias("n"),
        F.sum(lots).alias("total"),
        F.sum(shiftright(square, _HALF_BITS)).alias("squares_high"),
        F.sum(square % 2**_HALF_BITS).alias("squares_low"),
        F.min(lots).alias("low"),
        F.max(lots).alias("high"),
    )


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    return moments_df.groupBy(_KEY).agg(
        *(merge(name).alias(name) for name, merge in _MERGE_FUNCTIONS.items())
    )


def _utc_weekday() -> Column:
    return floor(pmod(col("week_hour") - LOCAL_OFFSET // HOUR, HOURS_PER_WEEK) / 24)


def _build_manifest(partials_df: DataFrame) -> DataFrame:
    digest = bit_xor(xxhash64(*_KEY, *_MERGE_FUNCTIONS)).alias("digest")
    return partials_df.groupBy(*_BATCH_KEY, _utc_weekday().alias("utc_weekday")).agg(
        digest
    )


def _filter_by_manifest(df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    keys = [*_BATCH_KEY, "utc_weekday"]
    matched_df = df.withColumn("utc_weekday", _utc_weekday()).join(
        broadcast_if_small(manifest_df.select(keys)), keys, "semi"
    )
    return matched_df.select(*_KEY, *_MERGE_FUNCTIONS)
