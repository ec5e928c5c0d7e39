"""Turn raw rows into time series that are ready for window functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from lotlake.functions.clock import HOUR, MICROS_PER_SECOND, SLOT_SECONDS, period_index
from lotlake.operators.sizing import (
    estimate_sort_partitions,
    estimate_aggregation_partitions,
)

SLOTS_PER_PACK = HOUR // SLOT_SECONDS

Aggregate = tuple[Callable[[Column], Column], str]


def aggregate_and_partition_series(
    df: DataFrame, keys: list[str], time: str, **aggregates: Aggregate
) -> DataFrame:
    """Aggregate to one row per key and timestamp, partitioned by key.

    Keyword arguments name the output columns, as in ``mean=(F.avg, "x")``.

    Rows are aggregated by key *and timestamp* before repartitioning by key, so a hot key is reduced across
    many tasks and does not skew the final partitions. This requires two shuffles. To reduce shuffle size,
    each hour's slots are packed into one row. Timestamps that are not aligned to a slot are preserved
    exactly, but pack less efficiently.

    Input and packed rows are counted first, so larger inputs produce more partitions rather than larger ones. For the
    same reason, packing happens after the first shuffle: one split of a highly compressed file can hold millions of
    rows. Downstream windows and aggregations that include the keys reuse the second shuffle's partitioning.
    """
    slot = col("_slot")
    slot_micros = lit(SLOT_SECONDS * MICROS_PER_SECOND).cast("bigint")
    slots = range(SLOTS_PER_PACK)

    def aggregate_by_slot(agg_func: Callable[[Column], Column], column: str) -> Column:
        return array(*(agg_func(when(slot == index, col(column))) for index in slots))

    slotted_df = df.withColumn(
        "_slot", pmod(period_index(time, SLOT_SECONDS), SLOTS_PER_PACK).cast("int")
    )
    slotted_df = slotted_df.withColumn("_start", unix_micros(time) - slot * slot_micros)
    group_count, row_count = slotted_df.select(
        approx_count_distinct(xxhash64(*keys, "_start")), count("*")
    ).first()
    agg_partitions = estimate_aggregation_partitions(
        df.sparkSession, row_count, group_count
    )
    sort_partitions = estimate_sort_partitions(df.sparkSession, row_count)
    packed_df = (
        slotted_df.repartition(agg_partitions, *keys, "_start")
        .groupBy(*keys, "_start")
        .agg(
            bit_or(call_function("shiftleft", lit(1), slot)).alias("_filled"),
            *(
                aggregate_by_slot(*aggregate).alias(name)
                for name, aggregate in aggregates.items()
            ),
        )
    )
    return (
        packed_df.repartition(sort_partitions, *keys)
        .sortWithinPartitions(*keys, "_start")
        .withColumn("_slot", explode(lit(list(slots))))
        .where(bit_get("_filled", slot) == 1)
        .select(
            *keys,
            timestamp_micros(col("_start") + slot * slot_micros).alias(time),
            *(col(name)[slot].alias(name) for name in aggregates),
        )
    )
