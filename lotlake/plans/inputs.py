"""Input readers and lake setup shared by the predefined queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotlake.bronze.snapshots import parse_snapshots
from lotlake.gold.capacity import get_availability_rows
from lotlake.gold.carparks import carpark_places
from lotlake.gold.week import week_profile
from lotlake.session import new_workspace_path
from lotlake.sources.bronze_stores import BronzeLake, ObjectTable
from lotlake.sources.tables import read_silver

# Models and backtests train on the history before this timestamp and are evaluated on the rest.
HOLDOUT_START = datetime(2025, 12, 23, tzinfo=UTC)


def create_lake(spark: SparkSession) -> str:
    """Return the path of a new, empty lake in the shared workspace, for queries that write data."""
    return new_workspace_path(spark, "lake")


def restore_lake(
    spark: SparkSession, data_dir: str, days: list[date] | None = None
) -> BronzeLake:
    """Restore the exported objects, optionally filtered to ``days``, to a new lake in their original file layout."""
    bronze = BronzeLake(spark, create_lake(spark))
    bronze.copy_in(read_snapshot_files(spark, data_dir, days))
    return bronze


def read_snapshot_files(
    spark: SparkSession, data_dir: str, days: list[date] | None = None
) -> DataFrame:
    """Read the snapshot files from the exported objects."""
    return ObjectTable(spark, data_dir).files(days)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the snapshots from the exported objects."""
    return parse_snapshots(read_snapshot_files(spark, data_dir))


def read_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver history rows for which availability can be computed."""
    return get_availability_rows(read_silver(spark, data_dir))


def read_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver history by carpark and hour of the week."""
    return week_profile(read_availability(spark, data_dir))


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each carpark's location from the silver history."""
    return carpark_places(read_silver(spark, data_dir))
