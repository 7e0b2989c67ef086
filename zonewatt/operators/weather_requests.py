"""Process per-zone weather requests: ``download`` a date range or ``renew`` a month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    lit,
    make_date,
    trunc,
    when,
)

from zonewatt.functions.times import DateRange, date_literal, month_label, parse_date
from zonewatt.operators.joins import join_lookup
from zonewatt.operators.weather import clean_measures, get_zone_points
from zonewatt.schemas import POINT_KEY
from zonewatt.workspace import materialize

# Defaults for renewal requests that do not specify a year or month.
DEFAULT_YEAR = 2025
DEFAULT_MONTH = 11


def resolve_request_windows(requests: DataFrame, default_range: DateRange) -> DataFrame:
    """Resolve each request to ``valid``, ``start_date``, ``end_excl`` and a month ``label``.

    For download requests, a missing start or end date falls back to ``default_range``.
    """

    def parse_date_or_default(name: str, default: Column) -> Column:
        return when(col(name) != "", parse_date(col(name))).otherwise(default)

    year = coalesce("renew_year", lit(DEFAULT_YEAR))
    month = coalesce("renew_month", lit(DEFAULT_MONTH))
    is_download = col("kind") == "download"
    is_valid_renewal = (
        (col("kind") == "renew") & year.between(1000, 9999) & month.between(1, 12)
    )
    month_start = col("month_start")
    start = when(
        is_download,
        parse_date_or_default("start_date", date_literal(default_range.first)),
    )
    end = when(
        is_download,
        date_add(
            parse_date_or_default("end_date", date_literal(default_range.last)), 1
        ),
    )
    is_valid = col("start").isNotNull() & col("end").isNotNull()
    return (
        requests.withColumn(
            "month_start", when(is_valid_renewal, make_date(year, month, lit(1)))
        )
        .withColumn("start", start.otherwise(month_start))
        .withColumn("end", end.otherwise(add_months(month_start, 1)))
        .select(
            "request_id",
            "zone",
            is_valid.alias("valid"),
            when(is_valid, col("start")).alias("start_date"),
            when(is_valid, col("end")).alias("end_excl"),
            month_label(month_start).alias("label"),
        )
    )


def with_zone_coordinates(request_windows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the coordinates of each request's zone, or nulls if there is no match."""
    return request_windows.join(get_zone_points(zones), "zone", "left")


def extract_requested_observations(
    requests_with_coords: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the observations that match each request's coordinates and date range.

    Requests are first expanded to the months in which their point has data. Including the month in
    the join key avoids comparing each observation with every request for its point.
    """
    day = col("time").cast("date")
    month = col("month")
    start = col("start_date")
    end = col("end_excl")
    observations_with_month = observations.withColumn("month", trunc(day, "month"))
    request_months = materialize(
        requests_with_coords.filter(start < end)
        .join(
            observations_with_month.select(*POINT_KEY, month).distinct(),
            list(POINT_KEY),
        )
        .filter((month >= trunc(start, "month")) & (month < end))
        .select(*POINT_KEY, month, "request_id", "zone", start, end)
    )
    return (
        join_lookup(observations_with_month, request_months, [*POINT_KEY, "month"])
        .filter((day >= start) & (day < end))
        .select(
            "request_id",
            col("time").alias("timestamp"),
            "zone",
            *clean_measures(observations_with_month)
        )
    )


def summarize_extract_status(
    requests_with_coords: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Return the status, row count and first and last timestamps of each request's extract."""
    request_stats = extracts.groupBy("request_id").agg(
        count("*").alias("n_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    status = (
        when(~col("valid"), "invalid")
        .when(col("lat").isNull(), "unknown_zone")
        .when(col("n_rows").isNull(), "no_data")
        .otherwise("ok")
    )
    return (
        requests_with_coords.join(request_stats, "request_id", "left")
        .select("request_id", status.alias("status"), "n_rows", "first_ts", "last_ts")
        .fillna({"n_rows": 0})
    )
