"""Spark session configuration and utilities for storing intermediate results in a shared directory."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lotlake.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PACKAGE_ARCHIVE = "lotlake-tasks.zip"
_ship_package_lock = threading.Lock()

type Stage = Callable[[DataFrame], DataFrame]

# Required for correctness: write standard Parquet timestamps and keep the last value of a duplicate JSON key.
REQUIRED_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance-only defaults, applied only by ``build_session``.
TUNING = {
    # Feed data compresses about 25:1, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "131072",
    # Compression also makes file size a poor estimate of join input size. Broadcast on runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # Optimise skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For jobs that scan JSON bodies: a row can reach 1 MB, so the default batch of 4,096 rows may not fit in memory.
BODY_SCAN_TUNING = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def build_session(
    app_name: str = "lotlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session configured for this library. Options set elsewhere override ``TUNING``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in TUNING.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return configure(spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply only ``REQUIRED_SETTINGS`` to the session. Called automatically by every reader and table."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions can fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lotlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Checkpoint ``rows`` and compute an aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet. Prefer this to ``checkpoint`` for large results that need column pruning."""
    return _stage_as_parquet(get_shared_dir(rows.sparkSession), rows)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage`` function that writes intermediate results to a new directory, which is deleted on exit."""
    scratch_dir = new_workspace_path(spark, "scratch")
    try:
        yield partial(_stage_as_parquet, scratch_dir)
    finally:
        filesystem.remove(spark, scratch_dir)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, unless it was submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = filesystem.qualify_path(
            spark, f"{new_workspace_path(spark, 'code')}/{_PACKAGE_ARCHIVE}"
        )
        filesystem.create(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def _stage_as_parquet(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/stage-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
