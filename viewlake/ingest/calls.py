"""Transformations on DataFrames of API calls: status checks, response parsing and run auditing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlake.functions import json_text
from viewlake.functions.labels import has_text
from viewlake.functions.numbers import total
from viewlake.functions.times import parse_date, parse_instant, utc_midnight
from viewlake.ingest.service import OK, REQUEST_SCHEMA, VISITOR_LIST
from viewlake.schemas import TEXT, struct
from viewlake.sources import feeds

# Client error statuses and the cause logged for each. Their response bodies are ignored.
CLIENT_ERROR_CAUSES = {401: "unauthorized", 403: "forbidden", 404: "not_found"}

_PAGED_FEEDS = (feeds.EVENTS.name, VISITOR_LIST)
# The record fields in array responses that drive ingestion itself.
_CONTROL_FIELDS = struct(
    visitor_key=TEXT, date=TEXT, received_at=TEXT, last_active_at=TEXT
)


def succeeded() -> Column:
    """Whether a call ended in status 200. Never null."""
    return F.col("status").eqNullSafe(OK)


def expects_array() -> Column:
    """Whether a call's feed returns an array of records rather than a single object."""
    return F.col("feed").isin(feeds.DAILY_STATS.name, *_PAGED_FEEDS)


def is_full_page() -> Column:
    """Whether a call returned a full page, so pagination should continue. Never null."""
    return F.coalesce(
        succeeded() & (json_text.array_length(F.col("body")) >= feeds.PAGE_SIZE),
        F.lit(False),
    )


def with_body_shape(calls: DataFrame) -> DataFrame:
    """Add each body's array ``length`` (null for non-arrays) and an ``is_object`` flag."""
    body = F.col("body")
    with_length = calls.withColumn("length", json_text.array_length(body))
    return with_length.withColumn(
        "is_object", F.col("length").isNull() & json_text.is_object(body)
    )


def with_body_summary(calls: DataFrame) -> DataFrame:
    """Add the ``with_body_shape`` columns plus an array's ``visitor_keys`` and ``newest`` cursor value in one parse."""
    feed = F.col("feed")
    body = F.col("body")
    records = F.col("records")
    cursor_values = (
        F.when(
            feed == feeds.DAILY_STATS.name,
            F.transform(records["date"], lambda day: utc_midnight(parse_date(day))),
        )
        .when(
            feed == feeds.EVENTS.name,
            F.transform(records["received_at"], parse_instant),
        )
        .when(
            feed == VISITOR_LIST, F.transform(records["last_active_at"], parse_instant)
        )
    )
    summary_columns = {
        "length": F.array_size(records),
        "is_object": records.isNull() & json_text.is_object(body),
        "visitor_keys": F.array_distinct(records["visitor_key"]),
        "newest": F.array_max(cursor_values),
    }
    parsed = calls.withColumn(
        "records", json_text.parse_array_records(body, _CONTROL_FIELDS)
    )
    return parsed.withColumns(summary_columns).drop("records")


def hit_page_limit(max_pages: int) -> Column:
    """Whether ``max_pages`` stopped pagination on this full page. Requires ``with_body_shape`` columns. Never null."""
    is_full = (
        F.col("feed").isin(*_PAGED_FEEDS)
        & succeeded()
        & (F.col("length") >= feeds.PAGE_SIZE)
    )
    return F.coalesce(is_full & (F.col("page") == max_pages), F.lit(False))


def ended_on_invalid_page() -> Column:
    """Whether pagination ended on a non-array body, such as truncated JSON. Requires ``with_body_shape`` columns."""
    return F.col("feed").isin(*_PAGED_FEEDS) & succeeded() & F.col("length").isNull()


def explode_array_responses(
    calls: DataFrame, fields: StructType, *keep_columns: str
) -> DataFrame:
    """Explode successful array responses into one row per element, with its ``position`` and typed fields."""
    elements = F.posexplode(json_text.parse_array_records(F.col("body"), fields)).alias(
        "position", "record"
    )
    exploded = calls.filter(succeeded()).select(*keep_columns, elements)
    return exploded.select(
        *keep_columns, "position", *json_text.cast_fields(F.col("record"), fields)
    )


def parse_object_responses(
    calls: DataFrame, fields: StructType, *keep_columns: str
) -> DataFrame:
    """Return one row per call with a ``found`` flag and the typed fields of its response object, if any."""
    parsed = calls.select(
        *keep_columns,
        F.when(succeeded(), json_text.parse_object_record(F.col("body"), fields)).alias(
            "record"
        )
    )
    return parsed.select(
        *keep_columns, F.col("record").isNotNull().alias("found"), "record.*"
    )


def extract_creation_times(calls: DataFrame) -> DataFrame:
    """Extract each media's creation timestamp from its metadata call; null if unavailable."""
    metadata = parse_object_responses(
        calls.filter(F.col("feed") == feeds.MEDIA.name),
        feeds.MEDIA.fields("created"),
        "resource",
    )
    return metadata.select(
        F.col("resource").alias("media_id"),
        parse_instant(F.col("created")).alias("created_at"),
    )


def extract_daily_records(daily_calls: DataFrame) -> DataFrame:
    """Extract daily stats records with their position in the response and the requested start date."""
    daily_records = explode_array_responses(
        daily_calls, feeds.DAILY_STATS.record, "resource", "start_date"
    )
    return daily_records.select(
        F.col("resource").alias("media_id"),
        "position",
        "start_date",
        parse_date(F.col("date")).alias("date"),
        "load_count",
        "play_count",
        "hours_watched",
    )


def extract_visitor_keys(event_calls: DataFrame) -> DataFrame:
    """Return distinct visitor keys from ``with_body_summary`` output, including known ones, as their totals changed."""
    visitor_keys = event_calls.filter(succeeded()).select(
        F.explode_outer("visitor_keys").alias("visitor_key")
    )
    return visitor_keys.filter(has_text("visitor_key")).distinct()


def extract_visitor_profiles(lookup_calls: DataFrame) -> DataFrame:
    """Return the status, ``found`` flag and profile activity fields for each visitor lookup."""
    fields = feeds.VISITORS.fields("last_active_at", "load_count", "play_count")
    profiles = parse_object_responses(
        lookup_calls, fields, "resource", "status"
    ).withColumnRenamed("resource", "visitor_key")
    return profiles.withColumn("last_active_at", parse_instant(F.col("last_active_at")))


def summarize_pagination(calls_with_shape: DataFrame) -> DataFrame:
    """Return request, page and record counts and the stop reason for each feed and resource."""
    length = F.when(succeeded(), F.col("length"))
    stop_reason = (
        F.when(~succeeded(), "failed")
        .when(length.isNull(), "not_array")
        .when(length == 0, "empty")
        .when(length < feeds.PAGE_SIZE, "short")
        .otherwise("capped")
    )
    return calls_with_shape.groupBy("feed", "resource").agg(
        F.count("*").alias("requests"),
        F.count_if(length > 0).alias("pages"),
        total(length).alias("records"),
        F.max_by(stop_reason, "page").alias("stop_reason"),
    )


def _failure_cause() -> Column:
    """Classify a failed call or unusable response; null otherwise. Requires ``with_body_shape`` columns."""
    cause = F.when(F.col("last_status").isNull(), F.col("fault")).when(
        F.col("status").isNull(), "retries_exhausted"
    )
    for status, name in CLIENT_ERROR_CAUSES.items():
        cause = cause.when(F.col("status") == status, name)
    has_expected_shape = F.when(expects_array(), F.col("length").isNotNull()).otherwise(
        F.col("is_object")
    )
    return cause.when(~succeeded(), "http_error").when(~has_expected_shape, "bad_body")


def build_audit_trail(calls_with_shape: DataFrame) -> DataFrame:
    """Build one audit row per call. Response bodies are excluded because they contain personal data."""
    should_count_records = ~F.col("status").isin(*CLIENT_ERROR_CAUSES)
    record_count = F.when(
        should_count_records, F.coalesce("length", F.col("is_object").cast("int"))
    ).otherwise(0)
    outcome = (
        "status",
        "attempts",
        "seconds",
        record_count.alias("records"),
        "last_status",
        _failure_cause().alias("cause"),
    )
    return calls_with_shape.select(*REQUEST_SCHEMA.names, *outcome)


def get_failed_calls(audit_trail: DataFrame) -> DataFrame:
    """Return the logged calls that failed or had an unusable response, each with its cause."""
    failed = audit_trail.filter(F.col("cause").isNotNull())
    return failed.select(
        "feed", "resource", "page", "attempts", "seconds", "last_status", "cause"
    )


def audit_summary(audit_trail: DataFrame) -> DataFrame:
    """Aggregate calls, retries, failures, records and elapsed time per feed."""
    return audit_trail.groupBy("feed").agg(
        F.count("*").alias("calls"),
        F.sum("attempts").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried_calls"),
        F.count_if(~succeeded()).alias("failed_calls"),
        F.sum("records").alias("records"),
        F.sum("seconds").alias("seconds"),
    )
