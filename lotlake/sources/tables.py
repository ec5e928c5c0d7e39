"""Readers for the input tables at ``<folder>/<name>.parquet``, each a Parquet file or a directory of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lotlake.schemas import INPUT_TABLES
from lotlake.session import configure

# Process a backlog in micro-batches of about this size, to limit the work lost if a job is interrupted.
STREAM_BATCH_BYTES = 64 * 1024**3

# By default a stream ignores files modified over a week before the newest one, such as restored files.
STREAM_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the silver history table, the input to most analyses."""
    return read_table(spark, folder, "silver_history")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, picking up files as they are added."""
    reader = (
        configure(spark)
        .readStream.schema(INPUT_TABLES[name])
        .options(**stream_options(files_per_batch))
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def stream_options(files_per_batch: int | None) -> dict[str, int | str]:
    """Return file stream options that limit the micro-batch size and include late-arriving files."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": STREAM_BATCH_BYTES}
    )
    return {**limit, "maxFileAge": STREAM_MAX_FILE_AGE}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
