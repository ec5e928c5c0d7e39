"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lotlake.session import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.lotlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

ROWS_PER_SALT = 500

_BYTES_PER_VALUE = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the small side of a join and choose a join hint from its estimated size.

    If it fits within the broadcast limit, broadcast it to avoid shuffling the large side. If it only fits
    per partition, use a shuffle hash join, which shuffles the large side without sorting it. Otherwise
    use a sort-merge join. Adaptive execution splits hot keys in the last two cases.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = sum(
        _estimate_size_bytes(col(field.name), field.dataType) for field in df.schema
    )
    checkpointed_df, size_bytes = checkpoint_and_measure(df, F.sum(row_bytes))
    if (size_bytes or 0) <= limit_bytes:
        return broadcast(checkpointed_df)
    return checkpointed_df.hint(
        "shuffle_hash"
        if size_bytes <= limit_bytes * _get_shuffle_partitions(df)
        else "merge"
    )


def join_with_adaptive_skew(
    df: DataFrame, grouped_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just grouped by ``keys``, letting adaptive execution split hot keys.

    Spark would reuse the partitioning of ``grouped_df``, but skew join optimisation requires both sides to come
    directly from a shuffle. Adding a hash of the keys as an extra join key forces that shuffle and speeds up the sort.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, grouped_df)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_salted(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join with salted keys.

    The cost depends on the output size, which adaptive execution cannot predict: it would coalesce the small inputs
    into a few partitions. Instead, hot keys in ``df`` are salted into buckets of about ``ROWS_PER_SALT`` rows,
    matching ``other_df`` rows are replicated for each salt, and the partition count is fixed.
    Rows of ``other_df`` with no matching key in ``df`` are dropped before replication.
    """
    keys, num_salts = list(keys), col("_salts")
    salt_counts_df = broadcast_if_small(
        df.groupBy(keys).agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
    )
    salted_df = df.join(salt_counts_df, keys).withColumn(
        "_salt", pmod(xxhash64(*df.columns), num_salts)
    )
    replicated_df = other_df.join(salt_counts_df, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    left, right = (
        side.drop("_salts").repartition(_get_shuffle_partitions(df), *keys, "_salt")
        for side in (salted_df, replicated_df)
    )
    return left.hint("merge").join(right, [*keys, "_salt"]).drop("_salt")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a hash table, including any nested values."""
    zero = lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
        case ArrayType():
            data_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            data_bytes = _estimate_size_bytes(map_entries(value), ArrayType(entry_type))
        case _:
            data_bytes = zero
    return coalesce(data_bytes, zero) + _BYTES_PER_VALUE


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
