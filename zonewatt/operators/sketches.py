"""Approximate aggregations using mergeable sketches, built map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from zonewatt.functions.times import year_month
from zonewatt.operators.backtests import relative_error
from zonewatt.schemas import ZONE_TIME_KEY

# A KLL sketch of this size has a normalized rank error of about 0.35%.
KLL_SIZE = 800
# A HyperLogLog sketch with 2^14 buckets has a standard error of about 0.8%.
HLL_BITS = 14
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def _explode_percentiles(
    percentiles: Sequence[int], values: Column, value_col: str
) -> Column:
    return explode(map_from_arrays(lit(list(percentiles)), values)).alias(
        "pct", value_col
    )


def load_summaries(load: DataFrame) -> DataFrame:
    """Build one quantile ``sketch`` per zone and year."""
    return load.groupBy("zone", year("timestamp").alias("year")).agg(
        kll_sketch_agg_double("load_mw", KLL_SIZE).alias("sketch")
    )


def estimate_load_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate quantiles per zone and year, per zone and for the grid, from the sketches alone."""
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return (
        sketches.rollup("zone", "year")
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("n_readings", kll_sketch_get_n_double("sketch"))
        .select(
            "zone",
            "year",
            "n_readings",
            _explode_percentiles(percentiles, estimates, "load_mw"),
        )
        .select("zone", "year", "pct", "n_readings", "load_mw")
    )


def estimate_error_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the relative forecast error for each hour of the day."""
    probabilities = [pct / 100 for pct in percentiles]
    return (
        scored.filter(col("load_mw") != 0)
        .groupBy(hour("timestamp").alias("hour"))
        .agg(
            count("*").alias("n_readings"),
            percentile_approx(
                relative_error(), probabilities, PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(
            "hour",
            "n_readings",
            _explode_percentiles(percentiles, col("estimates"), "rel_error"),
        )
        .select("hour", "pct", "n_readings", "rel_error")
    )


def estimate_monthly_coverage(lines: DataFrame) -> DataFrame:
    """Estimate distinct zones and readings among valid lines per month, per year and overall.

    A placeholder row, excluded from all counts, ensures a grand total row even for empty input.
    """
    placeholder = lines.sparkSession.sql("SELECT CAST(NULL AS STRING) AS zone")
    is_data_row = col("timestamp").isNotNull()
    return (
        lines.select(*ZONE_TIME_KEY)
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumns(year_month())
        .groupBy("year", "month")
        .agg(
            count_if(is_data_row).alias("n_lines"),
            hll_sketch_agg(when(is_data_row, xxhash64("zone")), HLL_BITS).alias(
                "zones"
            ),
            hll_sketch_agg(when(is_data_row, xxhash64(*ZONE_TIME_KEY)), HLL_BITS).alias(
                "readings"
            ),
        )
        .rollup("year", "month")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("zones")).alias("approx_zones"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("approx_readings"),
            (grouping("year") == 1).alias("is_overall"),
        )
        .filter(col("is_overall") | col("year").isNotNull())
        .drop("is_overall")
    )
