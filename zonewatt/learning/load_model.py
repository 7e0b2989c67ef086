"""A weather-aware day-ahead load model for all zones.

Each zone has its own calendar baseline and temperature slopes. A pooled regression across all zones
then learns how to weight those slopes and how much of a zone's recent deviation from its expected
load carries over to the next day. Loads are normalized by each zone's ``scale``, its mean absolute
training load, so that large and small zones are weighted equally.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    hour,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from zonewatt.functions.measures import cooling_degrees, heating_degrees
from zonewatt.functions.numbers import sum_columns, clamp
from zonewatt.functions.times import is_before
from zonewatt.learning.temperature import (
    cell_moments,
    solve_slopes,
    weather_effect,
    with_degrees,
)
from zonewatt.operators.joins import join_lookup
from zonewatt.operators.load_weather import DAY_AHEAD_HOURS, WEEK_HOURS
from zonewatt.operators.series import with_lookback
from zonewatt.schemas import READING_COLUMNS
from zonewatt.workspace import save_parquet

WEATHER_FEATURES = ("own_weather", "extra_heating", "extra_cooling")
# Window lengths in hours for the zone's rolling mean deviation, ending a day before the reading.
RECENT_FEATURES = {"recent_day": 24, "recent_week": WEEK_HOURS}
FEATURES = (*WEATHER_FEATURES, *RECENT_FEATURES)
RECENT_LOAD_DAYS = (DAY_AHEAD_HOURS + max(RECENT_FEATURES.values())) // 24

# Readings that deviate from the typical load by more than this fraction count as meter faults.
FAULT_SHARE = 0.6

_SLOT_KEYS = ["zone", "day_type", "hour"]


@dataclass(frozen=True)
class Hyperparameters:
    """Tunable parameters: the feature subset and the ridge penalty, relative to feature scale."""

    penalty: float = 0.0
    features: tuple[str, ...] = FEATURES


def _day_type() -> Column:
    """Encode the day type: 0 for Monday to Friday, 1 for Saturday and 2 for Sunday."""
    return greatest(weekday("timestamp") - 4, lit(0))


def _with_slot_columns(load_weather: DataFrame) -> DataFrame:
    readings = load_weather.select(*READING_COLUMNS, "temp")
    return readings.withColumns({"day_type": _day_type(), "hour": hour("timestamp")})


@dataclass(frozen=True)
class ZoneProfiles:
    """Fitted zone statistics: ``zones`` has one row per zone, ``slots`` one per zone and slot."""

    zones: DataFrame
    slots: DataFrame

    @classmethod
    def fit(cls, training: DataFrame, path: str) -> "ZoneProfiles":
        """Fit profiles on load and weather data, excluding meter faults, and save them."""
        median = percentile_approx("load_mw", 0.5).over(Window.partitionBy(*_SLOT_KEYS))
        is_valid = F.abs(col("load_mw") - median) <= FAULT_SHARE * F.abs(median)
        valid = (
            _with_slot_columns(training)
            .withColumn("is_sound", is_valid)
            .filter("is_sound")
        )
        slots = save_parquet(
            cell_moments(with_degrees(valid), _SLOT_KEYS), f"{path}/slots"
        )
        zone_stats = training.groupBy("zone").agg(
            count("*").alias("n_training"),
            avg("load_mw").alias("zone_mw"),
            avg(F.abs("load_mw")).alias("scale"),
        )
        slopes = solve_slopes(slots, ["zone"]).select(
            "zone", "heat_slope", "cool_slope"
        )
        return cls(
            save_parquet(zone_stats.join(slopes, "zone"), f"{path}/zones"), slots
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ZoneProfiles":
        """Load saved profiles."""
        return cls(
            spark.read.parquet(f"{path}/zones"), spark.read.parquet(f"{path}/slots")
        )

    def features(
        self, load_weather: DataFrame, since: dt.date | None = None
    ) -> DataFrame:
        """Compute the features and the regression target, ``departure``, for rows of known zones.

        Hours to forecast may have a null ``load_mw``. Features default to zero where weather or
        recent load is missing. If ``since`` is set, earlier rows are used only for the lookback.
        ``load_weather`` is scanned twice and shuffled once, before feature columns are added.
        """
        if since:
            history = load_weather.filter(
                ~is_before(since - dt.timedelta(RECENT_LOAD_DAYS))
            )
            return self.features(history).filter(~is_before(since))
        scale = col("scale")
        slot = col("slot")
        temp = col("temp")
        heating = col("extra_heating")
        cooling = col("extra_cooling")
        deviation = (col("load_mw") - col("usual_mw")) / scale - col("own_weather")
        inputs = [
            {"slot": try_element_at("slots", 24 * _day_type() + hour("timestamp"))},
            {
                "scale": when(scale > 0, scale).otherwise(1.0),
                "usual_mw": coalesce(slot["mean_load_mw"], "zone_mw"),
                "extra_heating": zeroifnull(
                    heating_degrees(temp) - slot["mean_heating"]
                ),
                "extra_cooling": zeroifnull(
                    cooling_degrees(temp) - slot["mean_cooling"]
                ),
            },
            {"own_weather": weather_effect(heating, cooling) / scale},
            {"departure": clamp(deviation, -FAULT_SHARE, FAULT_SHARE)},
        ]
        df = load_weather.select(*READING_COLUMNS, "temp")
        lookback_hours = 24 * RECENT_LOAD_DAYS
        enriched = with_lookback(
            df, ["zone"], lookback_hours, _recent_deviations, self._whole(), inputs
        )
        return enriched.select(
            *READING_COLUMNS, "n_training", scale, "usual_mw", "departure", *FEATURES
        )

    def _whole(self) -> DataFrame:
        """Return one row per zone, with ``slots`` as a map from slot index to slot means."""
        means = struct("mean_load_mw", "mean_heating", "mean_cooling")
        entries = collect_list(struct(24 * col("day_type") + col("hour"), means))
        per_zone = self.slots.dropna(subset=_SLOT_KEYS).groupBy("zone")
        return per_zone.agg(map_from_entries(entries).alias("slots")).join(
            self.zones, "zone"
        )


def _recent_deviations(window: WindowSpec) -> dict[str, Column]:
    """Compute rolling mean deviations from differences of running totals, in O(1) per row."""

    def rolling_total(agg_fn: Callable[[str], Column], hours: int) -> Column:
        end_frame, start_frame = (
            window.rangeBetween(
                Window.unboundedPreceding, -DAY_AHEAD_HOURS - 1 - offset
            )
            for offset in (0, hours)
        )
        return agg_fn("departure").over(end_frame) - zeroifnull(
            agg_fn("departure").over(start_frame)
        )

    return {
        name: zeroifnull(
            try_divide(rolling_total(F.sum, hours), rolling_total(count, hours))
        )
        for name, hours in RECENT_FEATURES.items()
    }


def fit_weights(
    features: DataFrame, candidates: Sequence[Hyperparameters]
) -> list[dict[str, float]]:
    """Fit a ridge regression of ``departure`` on the features across all zones, per candidate.

    The normal equations are aggregated in a single pass and reused for every candidate.
    Excluded or all-zero features get a weight of 0.
    """
    products = (
        avg(col(a) * col(b)) for a in FEATURES for b in (*FEATURES, "departure")
    )
    equations = np.reshape(
        features.agg(*map(zeroifnull, products)).first(), (len(FEATURES), -1)
    )

    def solve(params: Hyperparameters) -> dict[str, float]:
        indices = [FEATURES.index(name) for name in params.features]
        matrix = equations[np.ix_(indices, indices)] * (
            1 + params.penalty * np.eye(len(indices))
        )
        solution = np.linalg.lstsq(matrix, equations[indices, -1], rcond=1e-10)[0]
        return dict.fromkeys(FEATURES, 0.0) | dict(
            zip(params.features, solution.tolist())
        )

    return [solve(params) for params in candidates]


def contributions(weights: Mapping[str, float]) -> dict[str, Column]:
    """Decompose a row's forecast into calendar, recent load and weather contributions in MW."""

    def weighted_sum(names: Iterable[str]) -> Column:
        return sum_columns(col(name) * weights[name] for name in names)

    return {
        "calendar_mw": col("usual_mw"),
        "recent_load_mw": col("scale") * weighted_sum(RECENT_FEATURES),
        "weather_mw": col("scale")
        * (col("own_weather") + weighted_sum(WEATHER_FEATURES)),
    }


@dataclass(frozen=True)
class LoadModel:
    """The zone profiles together with the shared regression weights."""

    profiles: ZoneProfiles
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, training: DataFrame, path: str, params: Hyperparameters | None = None
    ) -> "LoadModel":
        """Fit on load and weather data, save the model and return it reloaded from ``path``.

        ``training`` is scanned several times, so it should be materialized.
        """
        spark = training.sparkSession
        features = ZoneProfiles.fit(training, path).features(training)
        [weights] = fit_weights(features, [params or Hyperparameters()])
        columns = (lit(weight).alias(name) for name, weight in weights.items())
        save_parquet(
            spark.range(1, numPartitions=1).select(*columns), f"{path}/weights"
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LoadModel":
        """Load a saved model."""
        weights = spark.read.parquet(f"{path}/weights").first().asDict()
        return cls(ZoneProfiles.load(spark, path), weights)

    def predict(
        self, load_weather: DataFrame, since: dt.date | None = None
    ) -> DataFrame:
        """Compute ``pred_mw`` and its three contributions for all rows, or from ``since`` onward."""
        components = contributions(self.weights)
        features = self.profiles.features(load_weather, since)
        return features.withColumns(components).withColumn(
            "pred_mw", sum_columns(map(col, components))
        )


def fit_error_bands(predictions: DataFrame, path: str) -> DataFrame:
    """Save the 10th, 50th and 90th percentiles of each zone's residuals (actual minus forecast)."""
    errors = percentile_approx(col("load_mw") - col("pred_mw"), [0.1, 0.5, 0.9], 1_000)
    return save_parquet(
        predictions.groupBy("zone").agg(errors.alias("errors")), f"{path}/bands"
    )


def with_quantiles(predictions: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``p10_mw``, ``p50_mw`` and ``p90_mw`` to forecasts using each zone's error bands."""
    quantiles = {
        f"p{pct}_mw": col("pred_mw") + col("errors")[index]
        for index, pct in enumerate((10, 50, 90))
    }
    with_bands = join_lookup(predictions, bands, ["zone"])
    return with_bands.withColumns(quantiles).drop("errors")
