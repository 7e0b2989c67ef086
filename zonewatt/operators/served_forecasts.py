"""Point-in-time reconstruction of the forecasts served by a model retrained every midnight.

Instead of training a model per day, each reading and cell mean gets a validity interval from
``since`` (inclusive) to ``until`` (exclusive). Each request uses the values valid on its date.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    greatest,
    hour,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
)

from zonewatt.functions.numbers import array_sum, round_half_even
from zonewatt.functions.times import date_literal, week_slot
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.columns import with_columns_evaluated_once
from zonewatt.operators.forecast_requests import ForecastRequestHandler, parse_requests
from zonewatt.schemas import (
    MODEL_KEY,
    LINE_ORDER_COLUMNS,
    READING_COLUMNS,
    ZONE_TIME_KEY,
)
from zonewatt.sources.parquet_tables import Days
from zonewatt.sources.zone_buckets import ZoneBuckets
from zonewatt.workspace import materialize


def audit_served_forecasts(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the served forecast, current forecast and actual load for each forecast hour.

    ``served_mw`` and its ``tier`` use only the valid ``lines`` received before the request date.
    Both are null if no zone had reported that hour of the day by then.
    """
    served_on = col("requested_at").cast("date").alias("served_on")
    request_dates = sorted(Days.of(requests, "requested_at").dates) or [dt.date.min]
    readings = ZoneBuckets.of(_reading_validity_spans(lines, request_dates[0]))
    cells = readings.store(_cell_validity_spans(readings.rows))
    current_readings = readings.rows.filter(col("until").isNull()).select(
        *READING_COLUMNS
    )
    cells_by_zone_hour = cells.groupBy("zone", "hour").agg(
        collect_list(struct("day_of_week", "since", "until", "load_mw")).alias("cells")
    )

    active_cells = F.filter("cells", lambda cell: _is_valid_on(cell, col("served_on")))
    weekday_cells = F.filter(
        active_cells, lambda cell: cell["day_of_week"] == weekday("timestamp")
    )
    tiers = {
        "tier_1": _mean_load(weekday_cells),
        "tier_2": _mean_load(active_cells),
        "tier_3": col("hour_mean"),
    }
    forecasts = (
        ForecastRequestHandler(Baseline.fit(current_readings))
        .answer(materialize(parse_requests(requests)))
        .withColumn("hour", hour("timestamp"))
        .join(
            materialize(requests.select("request_id", served_on).distinct()),
            "request_id",
        )
        .join(current_readings, list(ZONE_TIME_KEY), "left")
        .join(
            materialize(_hour_means_as_of(cells, request_dates)),
            ["served_on", "hour"],
            "left",
        )
        .join(materialize(cells_by_zone_hour), ["zone", "hour"], "left")
    )
    tier = coalesce(
        *(when(col(name).isNotNull(), n) for n, name in enumerate(tiers, 1))
    )
    return with_columns_evaluated_once(forecasts, tiers).select(
        "request_id",
        "request_pos",
        *ZONE_TIME_KEY,
        round_half_even(coalesce(*tiers)).alias("served_mw"),
        tier.alias("tier"),
        col("pred_load_mw").alias("current_mw"),
        "load_mw",
    )


def _is_valid_on(span: Column, date: Column) -> Column:
    return (span["since"] <= date) & (span["until"].isNull() | (date < span["until"]))


def _mean_load(spans: Column) -> Column:
    return try_divide(array_sum(spans["load_mw"]), size(spans))


def _reading_validity_spans(lines: DataFrame, first_date: dt.date) -> DataFrame:
    """Return each version of a reading with its validity interval, from ``first_date`` onward.

    Lines are shuffled once, partitioned by zone and date, because adjacent lines compress well.
    """
    valid_from = greatest(
        date_add(col("received_at").cast("date"), 1), date_literal(first_date)
    )
    arrival_window = Window.partitionBy("zone", "date", "timestamp").orderBy(
        "since", "line"
    )
    previous_min_line = F.min("line").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.select(*READING_COLUMNS, *LINE_ORDER_COLUMNS, valid_from.alias("since"))
        .withColumn("date", col("timestamp").cast("date"))
        .repartition("zone", "date")
        .withColumn("line", struct(*LINE_ORDER_COLUMNS, "load_mw"))
        .withColumn("wins", coalesce(col("line") < previous_min_line, lit(True)))
        .filter("wins")
        .withColumn("until", lead("since").over(arrival_window))
        .select(*ZONE_TIME_KEY, "line.load_mw", "since", "until")
    )


def _cell_validity_spans(readings: DataFrame) -> DataFrame:
    """Recompute each cell's mean for every date on which one of its readings changed."""
    change_dates = sort_array(array_distinct(col("readings.since")))
    active_readings = F.filter(
        "readings", lambda reading: _is_valid_on(reading, col("since"))
    )
    return (
        readings.withColumns(week_slot())
        .groupBy(*MODEL_KEY)
        .agg(collect_list(struct("since", "until", "load_mw")).alias("readings"))
        .withColumn("changes", change_dates)
        .select("*", posexplode("changes").alias("change", "since"))
        .withColumn("until", get("changes", col("change") + 1))
        .select(
            *MODEL_KEY, "since", "until", _mean_load(active_readings).alias("load_mw")
        )
    )


def _hour_means_as_of(cells: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Compute tier 3 means as of each date, pre-aggregating by span before exploding to dates."""
    span = struct("since", "until")
    covered_dates = F.filter(
        array(*map(date_literal, dates)), lambda date: _is_valid_on(span, date)
    )
    return (
        cells.groupBy("hour", "since", "until")
        .agg(F.sum("load_mw").alias("total"), count("*").alias("n_cells"))
        .withColumn("served_on", explode(covered_dates))
        .groupBy("served_on", "hour")
        .agg((F.sum("total") / F.sum("n_cells")).alias("hour_mean"))
    )
