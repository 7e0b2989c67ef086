"""Shared DuckDB SQL fragments that query views named after the input tables.

``LOAD``, ``MODEL``, ``WEATHER_CTES`` and similar constants are CTE lists for a ``WITH`` clause.
"""

MEASURE_NAMES = ("temp", "dwpt", "rhum", "prcp", "wspd", "pres", "coco")
MEASURES = ", ".join(MEASURE_NAMES)
CLEAN_MEASURES = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in MEASURE_NAMES
)
IN_NOVEMBER = "timestamp >= '2025-11-01' AND timestamp < '2025-12-01'"
ON_THE_HOUR = "timestamp = date_trunc('hour', timestamp)"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO or US-format timestamp, yielding null if invalid."""
    expr = strip_whitespace(expr)
    return rf"""CASE
        WHEN contains({expr}, '0000') THEN NULL
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace({expr}, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d [AP]M')
            THEN try_strptime({expr}, '%m/%d/%Y %I:%M:%S %p')
    END"""


def parse_date(expr: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` date, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def parse_number(expr: str) -> str:
    """Return SQL that parses a finite decimal number, yielding null if invalid."""
    expr = strip_whitespace(expr)
    return f"""CASE
        WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast({expr} AS DOUBLE))
        THEN try_cast({expr} AS DOUBLE) END"""


def to_utc(local_ts: str) -> str:
    """Return SQL that converts local time to UTC, treating the ambiguous fall-back hour as DST."""
    later_utc = f"timezone('UTC', timezone('America/Detroit', {local_ts}))"
    earlier_utc = f"({later_utc} - INTERVAL 1 HOUR)"
    return f"CASE WHEN {to_local_time(earlier_utc)} = {local_ts} THEN {earlier_utc} ELSE {later_utc} END"


def to_local_time(utc_ts: str) -> str:
    """Return SQL that converts a UTC timestamp to the load data's time zone."""
    return f"timezone('America/Detroit', timezone('UTC', {utc_ts}))"


def half_to_even(expr: str) -> str:
    """Return SQL that rounds to an integer, half to even, with a 1e-9 tolerance for ties."""
    return f"""(CASE WHEN abs({expr} - floor({expr}) - 0.5) <= 1e-9
        THEN 2 * round({expr} / 2) ELSE round({expr}) END)::BIGINT"""


def load_ctes(raw_table: str) -> str:
    """Build the ``parsed``, ``lines``, ``readings``, ``clean`` and ``hourly`` load CTEs."""
    return f"""
parsed AS (
    SELECT *, {parse_timestamp("datetime_beginning_ept")} AS timestamp, {parse_number("mw")} AS load_mw,
        CASE WHEN load_area NOT IN
            ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN upper({strip_whitespace("load_area")}) END AS zone
    FROM {raw_table}),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY zone, timestamp ORDER BY file_path, line_no) AS turn
    FROM parsed WHERE timestamp IS NOT NULL AND zone IS NOT NULL AND load_mw IS NOT NULL),
readings AS (
    SELECT *, timestamp::DATE AS date, year(timestamp)::INT AS year, month(timestamp)::INT AS month,
        (isodow(timestamp) - 1)::INT AS day_of_week, hour(timestamp)::INT AS hour
    FROM lines WHERE turn = 1),
clean AS (SELECT zone, timestamp, load_mw FROM readings),
hourly AS (SELECT * FROM readings WHERE {ON_THE_HOUR})"""


def model_ctes(readings_table: str) -> str:
    """Build the CTEs for the three model tiers: ``cells``, ``zone_hours`` and ``grid_hours``."""
    return f"""
cells AS (SELECT zone, day_of_week, hour, avg(load_mw) AS load_mean FROM {readings_table} GROUP BY ALL),
zone_hours AS (SELECT zone, hour, avg(load_mean) AS fallback_zone_hour FROM cells GROUP BY ALL),
grid_hours AS (SELECT hour, avg(load_mean) AS fallback_hour FROM cells GROUP BY ALL)"""


def predicted(relation: str) -> str:
    """Return a subquery adding tier values, ``pred_mw`` and ``tier`` by zone and timestamp."""
    return f"""(
    SELECT r.*, load_mean, fallback_zone_hour, fallback_hour,
        coalesce(load_mean, fallback_zone_hour, fallback_hour) AS pred_mw,
        CASE WHEN c.hour IS NOT NULL THEN 1 WHEN z.hour IS NOT NULL THEN 2 ELSE 3 END AS tier
    FROM {relation} r
    JOIN grid_hours g ON g.hour = hour(r.timestamp)
    LEFT JOIN zone_hours z ON z.zone = r.zone AND z.hour = g.hour
    LEFT JOIN cells c
        ON c.zone = r.zone AND c.hour = g.hour AND c.day_of_week = isodow(r.timestamp) - 1)"""


def every_hour_of(relation: str) -> str:
    """Return a subquery that explodes each row into the 24 hourly timestamps of its date."""
    return (
        f"(SELECT *, date + to_hours(unnest(range(24))) AS timestamp FROM {relation})"
    )


def csv_records_cte(files_table: str) -> str:
    """Build the ``records`` CTE: non-blank CSV lines as ``fields``, header at ``row_no`` 0."""
    return f"""
file_lines AS (
    SELECT file_name, list_filter(
        regexp_split_to_array(ltrim(content, chr(65279)), '\\r?(\\n|$)'),
        lambda line: trim(line, ' ' || chr(9)) <> ''
    ) AS texts
    FROM {files_table}),
records AS (
    SELECT file_name, row_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM (
        SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) - 1 AS row_no
        FROM file_lines))"""


LOAD = load_ctes("load_readings")

MODEL = f"{LOAD}, {model_ctes('readings')}"

FORECAST = f"""{MODEL},
zone_days AS (SELECT DISTINCT DATE '2025-11-12' AS date, zone FROM cells),
forecast AS (
    SELECT *, {half_to_even("pred_mw")} AS pred_load_mw
    FROM {predicted(every_hour_of("zone_days"))})"""

HOLDOUT = f"""{LOAD},
training AS (SELECT * FROM readings WHERE timestamp < '2025-11-01'),
held_out AS (SELECT * FROM readings WHERE timestamp >= '2025-11-01'),
{model_ctes("training")},
scored AS (SELECT *, pred_mw - load_mw AS error FROM {predicted("held_out")})"""

REQUESTS = f"""
requests AS (
    SELECT DISTINCT request_id, zones,
        coalesce({parse_date(strip_whitespace("target_date"))}, ({parse_timestamp("target_date")})::DATE) AS date
    FROM forecast_requests),
items AS (
    SELECT request_id, date, {strip_whitespace("unnest(string_split(zones, ','))")} AS zone,
        generate_subscripts(string_split(zones, ','), 1) AS place
    FROM requests),
listed AS (
    SELECT request_id, date, zone,
        row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS request_pos
    FROM items WHERE zone <> '')"""

ANSWERS = f"""{MODEL}, {REQUESTS},
wanted AS (
    SELECT * FROM listed
    UNION ALL
    SELECT request_id, date, unnest(known), generate_subscripts(known, 1)::INT
    FROM (SELECT *, (SELECT list(DISTINCT zone ORDER BY zone) FROM cells) AS known FROM requests)
    WHERE coalesce(zones, '') = ''),
answers AS (
    SELECT request_id, request_pos, date, zone, timestamp,
        {half_to_even("pred_mw")} AS pred_load_mw, tier
    FROM {predicted(every_hour_of("wanted"))})"""

ZONES = f"""
entries AS (
    SELECT zone, {parse_number("(document ->> '$[0]')")} AS lat,
        {parse_number("(document ->> '$[1]')")} AS lon
    FROM (SELECT zone, try_cast(coords AS JSON) AS document FROM zone_coords)),
points AS (SELECT * FROM entries WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

WEATHER_CTES = f"""{ZONES},
observations AS (
    SELECT lat, lon, time AS timestamp, issued_at, {CLEAN_MEASURES} FROM weather_observations),
latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY lat, lon, timestamp ORDER BY issued_at DESC) = 1),
fetched AS (SELECT timestamp, zone, {MEASURES} FROM observations JOIN points USING (lat, lon)),
current_weather AS (
    SELECT zone, timestamp, issued_at, {MEASURES} FROM latest JOIN points USING (lat, lon))"""

LOAD_DATE_RANGE_CTES = f"""{LOAD},
span AS (
    SELECT min(timestamp)::DATE AS start_date, max(timestamp)::DATE AS end_date,
        max(timestamp)::DATE + 1 AS end_excl
    FROM parsed)"""

IN_LOAD_DATE_RANGE = """timestamp >= (SELECT start_date FROM span)
    AND timestamp < (SELECT end_excl FROM span)"""

BACKFILL_CTES = f"{LOAD_DATE_RANGE_CTES}, {WEATHER_CTES}, backfill AS (SELECT * FROM fetched WHERE {IN_LOAD_DATE_RANGE})"

PERIOD_EXPR = """CASE
    WHEN year(timestamp) BETWEEN 2018 AND 2024 THEN year(timestamp)::VARCHAR
    WHEN year(timestamp) = 2025 AND month(timestamp) <= 10 THEN '2025_jan_oct'
    WHEN year(timestamp) = 2025 AND month(timestamp) = 11 THEN '2025_nov' END"""

COVERAGE_AGGS = (
    "count(*) AS n_rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts"
)

ARCHIVE_CTES = f"""
timed AS (SELECT {parse_timestamp("obs_time")} AS timestamp, zone, {CLEAN_MEASURES} FROM weather_archive),
archived AS (SELECT * FROM timed WHERE timestamp IS NOT NULL),
routed AS (
    SELECT {PERIOD_EXPR} AS period, timestamp, nullif(zone, '') AS zone, {MEASURES}
    FROM archived WHERE period IS NOT NULL)"""

LOAD_WEATHER_CTES = f"""{MODEL}, {WEATHER_CTES},
instants AS (SELECT *, date_trunc('hour', {to_utc("timestamp")}) AS hour_utc FROM readings),
load_weather AS (
    SELECT r.*, CASE WHEN w.temp BETWEEN -60 AND 60 THEN w.temp END AS temp,
        dwpt, rhum, prcp, wspd, pres, coco
    FROM instants r LEFT JOIN current_weather w ON w.zone = r.zone AND w.timestamp = r.hour_utc)"""
