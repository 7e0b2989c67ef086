"""Forecast requests: rows of ``request_id``, ``target_date`` and a comma-separated ``zones`` list.

Requested zones keep their case, order and duplicates, and must match the model's zones exactly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    upper,
    when,
)

from zonewatt.functions.numbers import integer_divide
from zonewatt.functions.text import split_list, strip
from zonewatt.functions.times import parse_date, parse_timestamp
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.columns import with_columns_evaluated_once
from zonewatt.operators.forecast import FORECAST_COLUMNS, forecast_days
from zonewatt.operators.ranking import with_global_row_number
from zonewatt.workspace import materialize

ANSWER_ORDER = ("request_id", "request_pos", "timestamp")
ZONES_PER_PAGE = 1_000


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse ``date`` (null if invalid) and ``zones`` (null for all)."""
    raw_date = col("target_date")
    unique = requests.select(
        "request_id", strip(raw_date).alias("target_date"), "zones"
    ).distinct()
    parse_exprs = {
        "date": coalesce(parse_date(raw_date), parse_timestamp(raw_date).cast("date")),
        "zones": when(col("zones") != "", split_list(col("zones"))),
    }
    return with_columns_evaluated_once(unique, parse_exprs).select(
        "request_id", "date", "zones"
    )


def explode_requested_zones(requests: DataFrame) -> DataFrame:
    """Explode parsed requests into one row per listed zone, with a 1-based ``request_pos``."""
    df = requests.select(
        "request_id", "date", posexplode("zones").alias("request_pos", "zone")
    )
    return df.withColumn("request_pos", col("request_pos") + 1)


def validate_requested_zones(requests: DataFrame, known_zones: DataFrame) -> DataFrame:
    """Flag zones in parsed requests that are duplicated, in the wrong case or not in the model."""
    known = materialize(known_zones)
    exact_lookup = known.select("zone", lit("known").alias("if_exact"))
    upper_lookup = known.select(
        col("zone").alias("upper"), lit("wrong_case").alias("if_upper")
    )
    first_pos = F.min("request_pos").over(Window.partitionBy("request_id", "zone"))
    return (
        explode_requested_zones(requests)
        .withColumns(
            {"repeated": col("request_pos") > first_pos, "upper": upper("zone")}
        )
        .join(exact_lookup, "zone", "left")
        .join(upper_lookup, "upper", "left")
        .withColumn("status", coalesce("if_exact", "if_upper", lit("unknown")))
        .select("request_id", "request_pos", "zone", "status", "repeated")
    )


class ForecastRequestHandler:
    """Serves any number of batches of parsed requests from a single model."""

    def __init__(self, model: Baseline):
        self._model = model.require_all_hours()
        self._zones = with_global_row_number(model.zones(), ["zone"], "request_pos")
        self._last_page = self._zones.count() // ZONES_PER_PAGE

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return 24 forecast rows per zone for each parsed request with a valid date."""
        valid = requests.dropna(subset="date")
        zone_days = explode_requested_zones(valid).unionByName(self._all_zones(valid))
        return forecast_days(self._model, zone_days).select(
            "request_id", col("request_pos").cast("int"), *FORECAST_COLUMNS, "tier"
        )

    def _all_zones(self, requests: DataFrame) -> DataFrame:
        """Expand all-zone requests, joining by page to spread each request across tasks."""
        pages = explode(sequence(lit(0), lit(self._last_page))).alias("page")
        request_pages = requests.filter(col("zones").isNull()).select(
            "request_id", "date", pages
        )
        zones = self._zones.withColumn(
            "page", integer_divide(col("request_pos"), ZONES_PER_PAGE)
        )
        return zones.join(request_pages, "page").drop("page")


def summarize_request_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each parsed request's status, with its total and fallback row counts."""
    counts = responses.groupBy("request_id").agg(
        count("*").alias("n_rows"),
        count_if(col("tier") == 2).alias("n_tier2"),
        count_if(col("tier") == 3).alias("n_tier3"),
    )
    status = (
        when(col("date").isNull(), "bad_date")
        .when(col("n_rows").isNull(), "no_zones")
        .otherwise("served")
    )
    return (
        requests.join(counts, "request_id", "left")
        .select("request_id", status.alias("status"), "n_rows", "n_tier2", "n_tier3")
        .fillna(0)
    )
