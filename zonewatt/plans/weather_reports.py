"""Data quality, gap-filling and geospatial queries for weather data."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.functions.measures import PLAUSIBLE_RANGES
from zonewatt.operators import proximity, weather_stats
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import Tables


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-range values for each weather point and measure."""
    return weather_stats.quality_report(Tables(spark, data_dir).observations())


WEATHER_QUALITY_REPORT_SQL = f"""
WITH {sql.WEATHER_CTES}
SELECT lat, lon, measure, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(*) FILTER (CASE WHEN measure IN ('temp', 'dwpt') THEN abs(value) > 60
        WHEN measure = 'rhum' THEN value NOT BETWEEN 0 AND 100
        WHEN measure = 'pres' THEN value NOT BETWEEN 850 AND 1100
        ELSE value < 0 END) AS n_implausible,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM observations)
    UNPIVOT INCLUDE NULLS (value FOR measure IN ({sql.MEASURES}))
GROUP BY ALL
"""


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revision frequency and delay, which indicate how long a month needs refreshing."""
    return weather_stats.revision_report(Tables(spark, data_dir).observations())


WEATHER_REVISIONS_SQL = f"""
WITH {sql.WEATHER_CTES},
histories AS (
    SELECT timestamp, count(DISTINCT issued_at) > 1 AS revised, max(issued_at) AS settled_at,
        list(CASE WHEN abs(temp) <= 60 THEN temp END ORDER BY issued_at) AS temps
    FROM observations GROUP BY lat, lon, timestamp)
SELECT year(timestamp)::INT AS year, month(timestamp)::INT AS month, count(*) AS n_hours,
    count(*) FILTER (revised) AS n_revised,
    avg(abs(temps[-1] - temps[1])) FILTER (revised) AS mean_temp_change,
    max(epoch(settled_at - timestamp) / 3600) FILTER (revised) AS max_delay_hours
FROM histories GROUP BY 1, 2
"""


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each zone's temperature series by linear interpolation."""
    tables = Tables(spark, data_dir)
    return weather_stats.fill_temperature_gaps(tables.observations(), tables.zones())


FILL_WEATHER_GAPS_SQL = f"""
WITH {sql.WEATHER_CTES},
known AS (
    SELECT zone, timestamp, temp, lead(temp) OVER series AS next_temp,
        date_diff('hour', timestamp, lead(timestamp) OVER series) AS step
    FROM current_weather WHERE temp BETWEEN -60 AND 60 AND {sql.ON_THE_HOUR}
    WINDOW series AS (PARTITION BY zone ORDER BY timestamp))
SELECT zone, timestamp, temp, false AS filled FROM known
UNION ALL
SELECT zone, timestamp + to_hours(ahead), temp + (next_temp - temp) * ahead / step, true
FROM (SELECT *, unnest(range(1, step)) AS ahead FROM known WHERE step <= 7)
"""


def daily_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily heating and cooling degree days per zone in the load data's time zone."""
    tables = Tables(spark, data_dir)
    return weather_stats.daily_degree_days(tables.observations(), tables.zones())


DAILY_DEGREE_DAYS_SQL = f"""
WITH {sql.WEATHER_CTES}
SELECT zone, {sql.to_local_time("timestamp")}::DATE AS date, count(*)::INT AS n_hours,
    min(temp) AS min_temp, max(temp) AS max_temp,
    avg(greatest(18 - temp, 0)) AS heating_degrees, avg(greatest(temp - 18, 0)) AS cooling_degrees
FROM current_weather WHERE temp BETWEEN -60 AND 60 GROUP BY ALL
"""

_HAS_VALID_COORDS = "abs(lat) <= 90 AND abs(lon) <= 180"
_HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""


def nearest_weather_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest point with observations for each zone that has none at its coordinates."""
    tables = Tables(spark, data_dir)
    return proximity.find_nearest_observed_points(tables.zones(), tables.observations())


NEAREST_WEATHER_POINT_SQL = f"""
WITH {sql.WEATHER_CTES},
orphans AS (SELECT * FROM points ANTI JOIN observations USING (lat, lon)),
candidates AS (SELECT DISTINCT lat, lon FROM observations WHERE {_HAS_VALID_COORDS}),
nearest AS (
    SELECT zone, b.lat AS point_lat, b.lon AS point_lon, {_HAVERSINE_KM} AS distance_km
    FROM (FROM orphans WHERE {_HAS_VALID_COORDS}) a JOIN candidates b ON {_HAVERSINE_KM} <= 50
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY zone) + 1e-9)
SELECT zone, point_lat, point_lon, distance_km FROM orphans LEFT JOIN nearest USING (zone)
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY point_lat, point_lon) = 1
"""


def weather_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-located or nearby zones into connected components so they can share fetches."""
    return proximity.cluster_weather_regions(Tables(spark, data_dir).zones())


WEATHER_REGIONS_SQL = f"""
WITH RECURSIVE {sql.ZONES},
placed AS (SELECT * FROM points WHERE {_HAS_VALID_COORDS}),
links AS (SELECT a.zone, b.zone AS other FROM placed a JOIN placed b ON {_HAVERSINE_KM} <= 3),
reach AS (
    SELECT zone, other FROM links
    UNION
    SELECT reach.zone, links.other FROM reach JOIN links ON links.zone = reach.other)
SELECT reach.zone, min(other) AS region, count(*) AS n_zones, count(DISTINCT (lat, lon)) AS n_points
FROM reach JOIN placed ON placed.zone = reach.other GROUP BY reach.zone
"""


def zone_weather_from_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each zone's weather from its four nearest stations to cover station outages."""
    tables = Tables(spark, data_dir)
    return proximity.impute_weather_from_stations(tables.zones(), tables.observations())


def _nearest_non_null_sql(column: str, measure: str) -> str:
    return f"arg_min({column}, place) FILTER ({measure} IS NOT NULL)"


ZONE_WEATHER_FROM_STATIONS_SQL = f"""
WITH {sql.WEATHER_CTES},
links AS (
    SELECT zone, b.lat, b.lon, {_HAVERSINE_KM} AS km,
        row_number() OVER (PARTITION BY zone ORDER BY round(km, 8), b.lat, b.lon) AS place
    FROM (FROM points WHERE {_HAS_VALID_COORDS}) a,
        (SELECT DISTINCT lat, lon FROM latest WHERE {_HAS_VALID_COORDS}) b
    WHERE km <= 50 QUALIFY place <= 4)
SELECT zone, timestamp, {", ".join(f"{_nearest_non_null_sql(m, m)} AS {m}" for m in sql.MEASURE_NAMES)},
    greatest({", ".join(_nearest_non_null_sql("km", m) for m in sql.MEASURE_NAMES)}) AS distance_km
FROM links JOIN latest USING (lat, lon) GROUP BY zone, timestamp
"""


def weather_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate weather forecasts against observations to assess accuracy by lead time."""
    tables = Tables(spark, data_dir)
    return weather_stats.forecast_errors(
        tables.read("weather_forecasts"), tables.observations()
    )


_FORECAST_ERRORS_BY_MEASURE = " UNION ALL ".join(
    f"""SELECT lat, lon, '{name}' AS measure, lead_day, f.{name} - o.{name} AS error
    FROM issues f JOIN latest o USING (lat, lon, timestamp)
    WHERE f.{name} BETWEEN {low} AND '{high}'::DOUBLE
        AND o.{name} BETWEEN {low} AND '{high}'::DOUBLE"""
    for name, (low, high) in PLAUSIBLE_RANGES.items()
    if name != "coco"
)

WEATHER_FORECAST_ERRORS_SQL = f"""
WITH {sql.WEATHER_CTES},
issues AS (
    SELECT DISTINCT *, time AS timestamp,
        ceil((epoch_us(time) - epoch_us(issued_at)) / 86400e6)::INT AS lead_day
    FROM weather_forecasts WHERE issued_at < time)
SELECT lat, lon, measure, lead_day, count(*) AS n_pairs, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM ({_FORECAST_ERRORS_BY_MEASURE}) WHERE isfinite(error) GROUP BY ALL
"""
