"""Reports on the clean load: energy, peaks, outages and meter faults."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.operators import load_quality, load_stats, sketches
from zonewatt.operators.baseline import Baseline
from zonewatt.operators.load import filter_on_the_hour
from zonewatt.plans import shared_sql as sql
from zonewatt.plans.tables import Tables
from zonewatt.workspace import materialize, save_parquet


def daily_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy, minimum load, peak load and load factor per zone."""
    return load_stats.daily_load(Tables(spark, data_dir).hourly_load())


DAILY_ZONE_LOAD_SQL = f"""
WITH {sql.LOAD}
SELECT zone, date, count(*)::INT AS n_hours, sum(load_mw) AS energy_mwh, min(load_mw) AS min_mw,
    max(load_mw) AS peak_mw, first(hour ORDER BY load_mw DESC, hour) AS peak_hour,
    CASE WHEN peak_mw > 0 THEN avg(load_mw) / peak_mw END AS load_factor
FROM hourly GROUP BY zone, date
"""


def energy_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly energy per zone and grid-wide, with like-for-like year-over-year growth."""
    return load_stats.energy_year_over_year(Tables(spark, data_dir).hourly_load())


ENERGY_YEAR_OVER_YEAR_SQL = f"""
WITH {sql.LOAD}
SELECT a.zone, a.year, a.month, count(*) AS n_hours, sum(a.load_mw) AS energy_mwh,
    count(b.zone) AS n_paired,
    sum(a.load_mw) FILTER (b.zone IS NOT NULL) / nullif(sum(b.load_mw), 0) AS growth_ratio
FROM hourly a
LEFT JOIN hourly b ON b.zone = a.zone AND b.timestamp = a.timestamp - INTERVAL 364 DAY
GROUP BY a.year, a.month, ROLLUP (a.zone)
"""


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's five highest grid peak days and every zone's share of those peak hours."""
    return load_stats.coincident_peaks(Tables(spark, data_dir).hourly_load())


COINCIDENT_PEAKS_SQL = f"""
WITH {sql.LOAD},
daily AS (
    SELECT year, timestamp, round(sum(load_mw), 6) AS system_mw
    FROM hourly GROUP BY year, date, timestamp
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY system_mw DESC, timestamp) = 1),
peaks AS (
    SELECT *,
        row_number() OVER (PARTITION BY year ORDER BY system_mw DESC, timestamp)::INT AS peak_rank
    FROM daily QUALIFY peak_rank <= 5)
SELECT year, peak_rank, timestamp, system_mw, zone, load_mw, load_mw / nullif(system_mw, 0) AS share
FROM peaks JOIN clean USING (timestamp)
"""


def largest_load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each zone's three largest hourly ramps in each direction."""
    return load_stats.find_largest_ramps(Tables(spark, data_dir).hourly_load())


LARGEST_LOAD_RAMPS_SQL = f"""
WITH {sql.LOAD},
ramps AS (
    SELECT a.zone, a.timestamp, round(a.load_mw - b.load_mw, 6) AS ramp_mw,
        CASE WHEN ramp_mw > 0 THEN 'up' ELSE 'down' END AS direction
    FROM hourly a JOIN hourly b ON b.zone = a.zone AND b.timestamp = a.timestamp - INTERVAL 1 HOUR)
SELECT zone, direction,
    row_number() OVER (PARTITION BY zone, direction ORDER BY abs(ramp_mw) DESC, timestamp)::INT
        AS ramp_rank,
    timestamp, ramp_mw
FROM ramps WHERE ramp_mw <> 0 QUALIFY ramp_rank <= 3
"""


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact load each zone meets or exceeds for fixed percentages of a year's hours."""
    return load_stats.duration_curve(Tables(spark, data_dir).hourly_load())


LOAD_DURATION_CURVE_SQL = f"""
WITH {sql.LOAD},
years AS (
    SELECT zone, year, count(*) AS n_hours, list(load_mw ORDER BY load_mw DESC) AS loads
    FROM hourly GROUP BY ALL)
SELECT zone, year, pct, n_hours, loads[ceil(pct * n_hours / 100)::INT] AS load_mw
FROM (SELECT *, unnest([1, 5, 10, 25, 50, 75, 90, 100]) AS pct FROM years)
"""


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run of missing hours inside each zone's load history."""
    return load_quality.load_gaps(Tables(spark, data_dir).hourly_load())


_GAPS_CTE = """
gaps AS (
    SELECT zone, previous + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
        date_diff('hour', previous, timestamp) - 1 AS n_missing
    FROM (
        SELECT *, lag(timestamp) OVER (PARTITION BY zone ORDER BY timestamp) AS previous
        FROM hourly)
    WHERE n_missing > 0)"""

LOAD_GAPS_SQL = f"WITH {sql.LOAD}, {_GAPS_CTE} SELECT * FROM gaps"


def fill_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to two days in each zone's hourly load with baseline predictions."""
    load = materialize(Tables(spark, data_dir).clean_load())
    return load_quality.fill_gaps(filter_on_the_hour(load), Baseline.fit(load))


FILL_LOAD_GAPS_SQL = f"""
WITH {sql.MODEL}, {_GAPS_CTE},
missing AS (
    SELECT zone, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS timestamp
    FROM gaps WHERE n_missing <= 48)
SELECT zone, timestamp, load_mw, 0 AS tier FROM hourly
UNION ALL
SELECT zone, timestamp, pred_mw, tier FROM {sql.predicted("missing")}
"""


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more hours in which a zone's meter reports the same value."""
    return load_quality.find_stuck_runs(Tables(spark, data_dir).hourly_load())


STUCK_METER_RUNS_SQL = f"""
WITH {sql.LOAD},
marked AS (
    SELECT *, timestamp - to_hours(row_number() OVER same_load) AS run
    FROM hourly WINDOW same_load AS (PARTITION BY zone, load_mw ORDER BY timestamp))
SELECT zone, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS n_hours, load_mw
FROM marked GROUP BY zone, load_mw, run HAVING n_hours >= 4
"""


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers per zone using the median absolute deviation, which is robust to spikes."""
    return load_quality.detect_anomalies(Tables(spark, data_dir).clean_load())


LOAD_ANOMALIES_SQL = f"""
WITH {sql.LOAD},
compared AS (
    SELECT zone, timestamp, load_mw,
        median(load_mw) OVER (PARTITION BY zone, day_of_week, hour) AS typical_mw
    FROM readings),
spreads AS (SELECT zone, median(abs(load_mw - typical_mw)) AS spread FROM compared GROUP BY ALL)
SELECT zone, timestamp, load_mw, typical_mw, (load_mw - typical_mw) / nullif(spread, 0) AS score
FROM compared JOIN spreads USING (zone) WHERE abs(score) > 10
"""


def load_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each zone's largest level shift, which biases a full-history mean."""
    return load_quality.detect_level_shifts(Tables(spark, data_dir).hourly_load())


LOAD_LEVEL_SHIFTS_SQL = f"""
WITH {sql.LOAD},
days AS (SELECT zone, date, avg(load_mw) AS level FROM hourly GROUP BY ALL HAVING count(*) >= 20),
cuts AS (
    SELECT zone, date, count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
        avg(level) OVER earlier AS mean_before, avg(level) OVER later AS mean_after,
        n_before * var_pop(level) OVER earlier + n_after * var_pop(level) OVER later AS squares
    FROM days
    WINDOW earlier AS
        (PARTITION BY zone ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    later AS (PARTITION BY zone ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT zone, (n_before + n_after)::INT AS n_days, date AS shift_date, mean_before, mean_after
FROM cuts WHERE n_before >= 7 AND n_after >= 7
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY round(squares, 9), date) = 1
"""


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load quantiles per zone and year from saved sketches that also merge into rollups."""
    tables = Tables(spark, data_dir)
    summaries = sketches.load_summaries(tables.clean_load())
    return sketches.estimate_load_quantiles(
        save_parquet(summaries, tables.output("load_summaries"))
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct zones and readings per month and year without deduplicating the feed."""
    return sketches.estimate_monthly_coverage(Tables(spark, data_dir).valid_lines())
