"""Completeness and health reports for the pollers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    sequence,
)

from lotlake.bronze.polls import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    MAX_PAGES,
    POLL_KEY,
    aggregate_lta_polls,
)
from lotlake.functions.clock import HOUR, MICROS_PER_SECOND, floor_to, micros_between
from lotlake.operators.quantiles import exact_median
from lotlake.session import checkpoint

POLL_TIME_LIMIT_SECONDS = 30


def find_incomplete_polls(pages: DataFrame) -> DataFrame:
    """Return the LTA polls that silently skipped pages or never reached the end of the feed."""

    def is_missing(page_no: Column) -> Column:
        return element_at("sizes", page_no).isNull() & ~page_no.eqNullSafe(
            col("end_page")
        )

    page_sizes = array_compact(F.slice("sizes", 1, col("last_page")))
    return (
        aggregate_lta_polls(pages.where(col("page_no").between(1, MAX_PAGES)))
        .withColumn("sizes", col("answers.size"))
        .withColumn("last_page", coalesce("end_page", "last_attempted"))
        .select(
            *POLL_KEY,
            col("end_page").isNotNull().alias("ended"),
            "last_page",
            array_join(F.filter(sequence(lit(1), "last_page"), is_missing), ",").alias(
                "missing_pages"
            ),
            aggregate(
                page_sizes, lit(0).cast("bigint"), lambda total, size: total + size
            ).alias("records"),
        )
        .where(~col("ended") | (col("missing_pages") != ""))
    )


def compute_hourly_poll_health(
    lta_pages: DataFrame, hdb_responses: DataFrame
) -> DataFrame:
    """Compute attempt counts by outcome and poll duration statistics per feed and UTC hour."""
    status = col("status")
    outcome_conditions = {
        "attempts": lit(True),
        "ok": status == HTTP_OK,
        "rate_limited": status == HTTP_RATE_LIMITED,
        "no_response": status.isNull(),
        "http_errors": ~status.isin(HTTP_OK, HTTP_RATE_LIMITED),
    }
    lta_attempts, hdb_attempts = (
        df.select(
            lit(source).alias("source"),
            "request_id",
            *POLL_KEY,
            "received_at",
            "status",
        )
        for source, df in (("lta", lta_pages), ("hdb", hdb_responses))
    )
    polls = checkpoint(
        lta_attempts.unionByName(hdb_attempts)
        .distinct()
        .groupBy("source", *POLL_KEY)
        .agg(
            micros_between("poll_start", F.max("received_at")).alias("micros"),
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
        .withColumn("hour_start", floor_to("poll_start", HOUR))
    )
    group_keys = ["source", "hour_start"]
    hourly_stats = polls.groupBy(group_keys).agg(
        count("*").alias("polls"),
        *(F.sum(name).alias(name) for name in outcome_conditions),
        count_if(col("micros") > POLL_TIME_LIMIT_SECONDS * MICROS_PER_SECOND).alias(
            "slow_polls"
        ),
        F.max("micros").alias("longest"),
    )
    return (
        hourly_stats.join(exact_median(polls, group_keys, "micros"), group_keys)
        .withColumns(
            {
                "median_seconds": col("median") / MICROS_PER_SECOND,
                "max_seconds": col("longest") / MICROS_PER_SECOND,
            }
        )
        .drop("median", "longest")
    )
