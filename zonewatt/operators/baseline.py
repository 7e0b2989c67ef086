"""The baseline model: mean load per zone, weekday and hour, with two coarser fallbacks.

A forecast uses the first available tier:

1. the model's cell for the zone, weekday and hour;
2. the mean of the zone's cells for that hour;
3. the mean of all zones' cells for that hour, which also covers unknown zones.

The fallbacks weight cells equally, regardless of the number of readings in each.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    get,
    grouping,
    lit,
    weekday,
    when,
)

from zonewatt.errors import InvalidModelError
from zonewatt.functions.numbers import is_finite
from zonewatt.functions.times import week_slot
from zonewatt.operators.columns import require_columns
from zonewatt.schemas import MODEL_KEY
from zonewatt.workspace import Materializer, materialize

TIER_COLUMNS = ("load_mean", "fallback_zone_hour", "fallback_hour")


def weekly_profile(load: DataFrame, with_counts: bool = False) -> DataFrame:
    """Average cleaned load per cell, optionally adding ``n_readings``. Empty cells are omitted."""
    count_exprs = [count("*").alias("n_readings")] if with_counts else []
    grouped = load.withColumns(week_slot()).groupBy(*MODEL_KEY)
    return grouped.agg(avg("load_mw").alias("load_mean"), *count_exprs)


def fallback_means(cells: DataFrame) -> DataFrame:
    """Compute the tier 2 and tier 3 fallback means. Tier 3 rows have a null zone."""
    return (
        cells.groupingSets([["zone", "hour"], ["hour"]], "zone", "hour")
        .agg(
            (grouping("zone").cast("int") + 2).alias("tier"),
            avg("load_mean").alias("fallback_mw"),
        )
        .select("tier", "zone", "hour", "fallback_mw")
    )


def model_coverage(load: DataFrame) -> DataFrame:
    """Count how many of the week's 168 hours each tier would cover, per zone."""
    n_cells = F.sum(bit_count("weekdays"))
    n_hours = count("*")
    return (
        load.withColumns(week_slot())
        .groupBy("zone", "hour")
        .agg(
            count("*").alias("n_readings"),
            F.max("timestamp").alias("last_ts"),
            bit_or(expr("shiftleft(1, day_of_week)")).alias("weekdays"),
        )
        .groupBy("zone")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.max("last_ts").alias("last_ts"),
            n_cells.cast("int").alias("n_tier1"),
            (7 * n_hours - n_cells).cast("int").alias("n_tier2"),
            (7 * (24 - n_hours)).cast("int").alias("n_tier3"),
        )
    )


@dataclass(frozen=True)
class Baseline:
    """A validated model: a distributed DataFrame of cells and the 24 hourly tier 3 means.

    ``store`` materializes its intermediate tables. Bucketing them by zone avoids a shuffle.
    """

    cells: DataFrame
    hour_means: tuple[float | None, ...]
    store: Materializer = materialize

    @classmethod
    def fit(cls, load: DataFrame, store: Materializer = materialize) -> "Baseline":
        """Train on cleaned load data, materializing the cells in a scratch table."""
        return cls.from_cells(store(weekly_profile(load)), store)

    @classmethod
    def from_cells(
        cls, cells: DataFrame, store: Materializer = materialize
    ) -> "Baseline":
        """Build a model, validating that keys are unique and in range and means are finite."""
        require_columns(cells, [*MODEL_KEY, "load_mean"])
        cells = cells.select(
            col("zone").cast("string"),
            col("day_of_week").cast("int"),
            col("hour").cast("int"),
            col("load_mean").cast("double"),
        )
        is_valid = (
            (col("copies") == 1)
            & col("zone").isNotNull()
            & col("day_of_week").between(0, 6)
            & col("hour").between(0, 23)
            & is_finite(col("load_mean"))
        )
        means_by_hour = dict(
            cells.groupBy(*MODEL_KEY)
            .agg(count("*").alias("copies"), F.max("load_mean").alias("load_mean"))
            .groupBy(when(is_valid, col("hour")))
            .avg("load_mean")
            .collect()
        )
        if None in means_by_hour:
            raise InvalidModelError(
                "The model has repeated keys, impossible keys or missing means"
            )
        return cls(cells, tuple(means_by_hour.get(hour) for hour in range(24)), store)

    def require_all_hours(self) -> "Baseline":
        """Raise ``InvalidModelError`` unless every hour of the day is covered by some tier."""
        missing = [hour for hour, mean in enumerate(self.hour_means) if mean is None]
        if missing:
            raise InvalidModelError(
                f"No zone of the model has a mean for the hours {missing}"
            )
        return self

    def zones(self) -> DataFrame:
        """Return the distinct zones in the model."""
        return self.cells.select("zone").distinct()

    @cached_property
    def _zone_hours(self) -> DataFrame:
        """Pivot weekday means into one row per zone and hour, so one join covers tiers 1 and 2.

        The result is materialized because adaptive query execution cannot split a skewed key in a
        join that reads directly from an aggregation.
        """
        day_means = (
            F.max(when(col("day_of_week") == day, col("load_mean"))) for day in range(7)
        )
        pivoted = self.cells.groupBy("zone", col("hour").alias("_hour")).agg(
            array(*day_means).alias("_weekdays"),
            avg("load_mean").alias("fallback_zone_hour"),
        )
        return self.store(pivoted)

    def with_tiers(self, df: DataFrame) -> DataFrame:
        """Add each tier's value (null if unavailable), looked up by ``zone`` and ``timestamp``."""
        hour_means = lit(list(self.hour_means)).cast("array<double>")
        return (
            df.withColumn("_hour", F.hour("timestamp"))
            .join(self._zone_hours, ["zone", "_hour"], "left")
            .select(
                *df.columns,
                get("_weekdays", weekday("timestamp")).alias("load_mean"),
                "fallback_zone_hour",
                get(hour_means, col("_hour")).alias("fallback_hour"),
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the unrounded ``pred_mw`` and its ``tier``; both are null if no tier has a value."""
        tiers = (
            when(col(name).isNotNull(), n) for n, name in enumerate(TIER_COLUMNS, 1)
        )
        return self.with_tiers(df).select(
            *df.columns,
            coalesce(*TIER_COLUMNS).alias("pred_mw"),
            coalesce(*tiers).alias("tier"),
        )
