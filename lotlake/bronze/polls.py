"""Build snapshots from the pollers' HTTP request logs.

A poll is identified by (``zone_id``, ``poll_start``). Its records pass through unvalidated because
bronze stores the raw feed data. The snapshots have the columns ``zone_id``, ``snapshot_timestamp``,
``poll_start``, ``poll_end``, ``pages``, ``records_count`` and ``records`` (a JSON array string), as expected
by ``BronzeLake.land``. Records are shuffled once, by zone and slot; later steps reuse that partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    dense_rank,
    is_variant_null,
    lit,
    max_by,
    min_by,
    nullifzero,
    struct,
    when,
)

from lotlake.functions.binding import let, with_columns_once
from lotlake.functions.clock import SLOT_SECONDS, floor_to
from lotlake.functions.json_spans import FIRST_ELEMENT, extract_raw_json
from lotlake.functions.json_values import (
    as_type,
    concat_lists,
    list_length,
    get_member,
    parse_document,
)
from lotlake.sources.bronze_stores import SLOT_KEYS

POLL_KEY = ["zone_id", "poll_start"]

# Poller limits: LTA pages per poll, and HDB attempts per poll.
MAX_PAGES = 9
MAX_ATTEMPTS = 3

HTTP_OK = 200
HTTP_RATE_LIMITED = 429


def with_snapshot_timestamp(attempts: DataFrame) -> DataFrame:
    """Add ``snapshot_timestamp`` by rounding ``poll_start`` down to the start of its slot."""
    return attempts.withColumn(
        "snapshot_timestamp", floor_to("poll_start", SLOT_SECONDS)
    )


def aggregate_lta_polls(pages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Aggregate the page request log to one row per LTA poll.

    * ``answers``: the earliest valid response for each page, starting at page 1, or null if there is none. Each
      has its array's ``size`` (null without an array), whether it ``ends`` the poll, and any ``extra_columns``;
    * ``end_page``: the first empty page, or null if there is none;
    * ``last_attempted`` and ``poll_end``: the highest page number and latest response time across all attempts.

    Each page is aggregated separately, so a poll holds at most ``MAX_PAGES`` responses, even with duplicate log rows.
    """

    def summarize_page(page: Column) -> Column:
        def build_summary(size: Column) -> Column:
            is_end_page = is_variant_null(page["value"]) | size.eqNullSafe(0)
            return struct(size.alias("size"), is_end_page.alias("ends"), *extra_columns)

        return when(page.isNotNull(), let(list_length(page["value"]), build_summary))

    def get_earliest_response(page_no: int) -> Column:
        is_candidate = (col("page_no") == page_no) & col("answer").isNotNull()
        return min_by("answer", when(is_candidate, _arrival_order()))

    return (
        with_columns_once(
            with_snapshot_timestamp(pages),
            answer=let(_parse_response("value"), summarize_page),
        )
        .repartition(*SLOT_KEYS)
        .groupBy(*SLOT_KEYS, "poll_start")
        .agg(
            array(
                *(get_earliest_response(page_no) for page_no in range(1, MAX_PAGES + 1))
            ).alias("answers"),
            F.max("page_no").alias("last_attempted"),
            F.max("received_at").alias("poll_end"),
        )
        .withColumn(
            "end_page", nullifzero(array_position("answers.ends", True)).cast("int")
        )
    )


def lta_snapshots(pages: DataFrame) -> DataFrame:
    """Concatenate each poll's pages up to the first empty one, and keep the latest poll per slot.

    Pages with no valid response are skipped; a response without a record array invalidates the poll. The ``pages``
    column counts the pages before the empty one, or is ``MAX_PAGES + 1`` if the poll never reached it.
    """
    page_count = coalesce(col("end_page") - 1, lit(MAX_PAGES + 1))
    included_pages = array_compact(F.slice("answers", 1, page_count))
    pages_with_records = pages.withColumn(
        "records", extract_raw_json(pages.sparkSession, col("body"), "value")
    )
    polls = aggregate_lta_polls(pages_with_records, col("records")).select(
        *SLOT_KEYS,
        "poll_start",
        "poll_end",
        page_count.alias("pages"),
        aggregate(
            included_pages["size"], lit(0), lambda total, size: total + size
        ).alias("records_count"),
        concat_lists(included_pages["records"]).alias("records"),
    )
    return _latest_per_slot(polls)


def hdb_snapshots(responses: DataFrame) -> DataFrame:
    """Extract the records from each poll's first terminal attempt, and keep the latest poll per slot.

    A missing response, rate limit or malformed body falls through to the next attempt. Any other HTTP error, or
    a non-array ``carpark_data``, invalidates the poll. A missing key counts as a success with no records.
    """

    def classify_response(response: Column) -> Column:
        item = as_type(
            get_member(response["items"], "$[0]"), "struct<carpark_data variant>"
        )
        is_success = response.isNotNull() & (
            response["items"].isNull() | item.isNotNull()
        )
        is_fatal_error = ~col("status").isin(HTTP_OK, HTTP_RATE_LIMITED)
        size = when(item["carpark_data"].isNull(), 0).otherwise(
            list_length(item["carpark_data"])
        )
        return struct(
            (is_success | is_fatal_error).alias("decisive"),
            when(is_success, size).alias("records_count"),
        )

    records_json = extract_raw_json(
        responses.sparkSession, col("body"), "items", FIRST_ELEMENT, "carpark_data"
    )
    attempts = with_snapshot_timestamp(responses).withColumn(
        "records", coalesce(records_json, lit("[]"))
    )
    # Use dense_rank so that duplicate log rows get the same attempt number.
    attempt_no = dense_rank().over(
        Window.partitionBy(*SLOT_KEYS, "poll_start").orderBy(
            "received_at", "request_id"
        )
    )
    poll_end = col("received_at").alias("poll_end")
    poll_result = struct(
        poll_end, lit(1).alias("pages"), "outcome.records_count", "records"
    )
    polls = (
        with_columns_once(
            attempts, outcome=let(_parse_response("items"), classify_response)
        )
        .repartition(*SLOT_KEYS)
        .withColumn("attempt", attempt_no)
        .where((col("attempt") <= MAX_ATTEMPTS) & col("outcome.decisive"))
        .groupBy(*SLOT_KEYS, "poll_start")
        .agg(min_by(poll_result, "attempt").alias("ending"))
    )
    return _latest_per_slot(polls.select(*SLOT_KEYS, "poll_start", "ending.*"))


def _parse_response(key: str) -> Column:
    """Parse ``body`` into a struct with ``key`` as a variant; null unless it is a JSON object with status 200."""
    return when(
        col("status") == HTTP_OK, parse_document(col("body"), f"struct<{key} variant>")
    )


def _arrival_order() -> Column:
    return struct("received_at", "request_id")


def _latest_per_slot(polls: DataFrame) -> DataFrame:
    """Return the latest valid poll per slot. A null ``records_count`` marks a poll as invalid."""
    valid_poll_start = when(col("records_count").isNotNull(), col("poll_start"))
    poll = struct("poll_start", "poll_end", "pages", "records_count", "records")
    return (
        polls.groupBy(SLOT_KEYS)
        .agg(max_by(poll, valid_poll_start).alias("poll"))
        .where(col("poll").isNotNull())
        .select(*SLOT_KEYS, "poll.*")
    )
