"""Forecast the hours that a zone has never reported from its nearest neighbours (donors).

The search is approximate: each donor is indexed by the nearest of a few sampled pivots. A zone
ranks the pivots by distance over its observed hours, and is compared only with the donors of the
nearest ones. The number of pivots to search is calibrated with an exact search for a few probe
zones.
"""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from zonewatt.functions.numbers import array_sum
from zonewatt.learning.neighbours import N_PROBES
from zonewatt.learning.shapes import MIN_SHAPE_READINGS
from zonewatt.operators.baseline import Baseline, weekly_profile
from zonewatt.operators.forecast import forecast_all_zones
from zonewatt.schemas import ZONE_TIME_KEY
from zonewatt.workspace import materialize

MAX_PIVOTS = 20_000
# Search enough pivots to reach this recall of the probe zones' exact nearest donors.
TARGET_RECALL = 0.98
# The zones that search the same pivot are salted into groups of about this size.
ZONES_PER_GROUP = 2_000

_PAIRS_PER_STEP = 50_000
_HOURS = range(24)


def forecast_from_donors(load: DataFrame, date: dt.date, k: int = 5) -> DataFrame:
    """Return a date's unrounded forecast, replacing tier 3 with the mean of ``k`` scaled donors.

    A zone with no load or no candidate donor keeps its tier 3 value and has empty ``donors``.
    """
    profile = materialize(weekly_profile(load, with_counts=True))
    model = Baseline.from_cells(profile)
    forecast = materialize(model.with_tiers(forecast_all_zones(model, [date])))
    hourly = sort_array(
        collect_list(struct("timestamp", "fallback_zone_hour", "pred_mw"))
    )
    zones = materialize(
        forecast.groupBy("zone")
        .agg(
            hourly["fallback_zone_hour"].alias("usual"),
            hourly["pred_mw"].alias("preds"),
        )
        .where(exists("usual", lambda mean: mean != 0))
        .join(
            profile.groupBy("zone").agg(F.sum("n_readings").alias("n_readings")), "zone"
        )
    )
    has_gaps = exists("usual", lambda mean: mean.isNull())
    candidates = zones.where(~has_gaps & (col("n_readings") >= MIN_SHAPE_READINGS))
    matches = _choose_donors(
        zones.where(has_gaps).select("zone", "usual"), candidates, k
    )

    donors = sort_array(collect_list(struct("donor", "scale", "preds"))).alias("gifts")
    tier3_donors = when(col("tier") == 3, col("gifts"))
    hour = F.hour("timestamp")
    scaled = transform(
        tier3_donors, lambda donor: donor["scale"] * get(donor["preds"], hour)
    )
    return forecast.join(matches.groupBy("zone").agg(donors), "zone", "left").select(
        *ZONE_TIME_KEY,
        "tier",
        coalesce(tier3_donors["donor"], array().cast("array<string>")).alias("donors"),
        coalesce(array_sum(scaled) / size(scaled), "pred_mw").alias("pred_mw"),
    )


def _choose_donors(recipients: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    n_pivots = min(math.ceil(math.sqrt(candidates.count())), MAX_PIVOTS)
    sampled_rows = (
        candidates.orderBy(xxhash64("zone")).select("usual").limit(n_pivots).collect()
    )
    pivots = np.array(sampled_rows, dtype=float).reshape(-1, len(_HOURS))
    donor_index = materialize(
        candidates.select(
            col("zone").alias("donor"),
            col("usual").alias("offered"),
            "preds",
            _ranked_pivots(pivots, 1)[0].alias("pivot"),
        )
    )

    def search(zones: DataFrame, n_searched: int) -> DataFrame:
        ranked = posexplode_outer(_ranked_pivots(pivots, n_searched)).alias(
            "rank", "pivot"
        )
        return _find_nearest_donors(
            materialize(zones.select("*", ranked)), donor_index, k
        )

    probes = recipients.orderBy(xxhash64("zone")).limit(N_PROBES)
    rank_cutoff = (
        search(probes, n_pivots).agg(percentile("rank", TARGET_RECALL)).first()[0]
    )
    matches = search(recipients, max(math.ceil(rank_cutoff or 0) + 1, k))
    return matches.join(donor_index.select("donor", "preds"), "donor")


def _ranked_pivots(pivots: np.ndarray, count: int) -> Column:
    """Return the indices of the ``count`` pivots nearest to ``usual``, ordered by distance.

    Return all pivots if fewer than ``count`` have nonzero load in the zone's observed hours.
    """

    def rank_pivots(profile: np.ndarray) -> np.ndarray:
        observed = ~np.isnan(profile)
        magnitudes = np.abs(pivots[:, observed]).mean(axis=1, keepdims=True)
        pivot_shapes = pivots[:, observed] / np.where(
            magnitudes > 0, magnitudes, np.nan
        )
        zone_shape = profile[observed] / np.abs(profile[observed]).mean()
        order = np.linalg.norm(pivot_shapes - zone_shape, axis=1).argsort()
        return order[:count] if np.count_nonzero(magnitudes) >= count else order

    def rank_pivots_batch(profiles: pd.Series) -> pd.Series:
        return profiles.map(rank_pivots)

    return pandas_udf(rank_pivots_batch, "array<bigint>")("usual")


def _find_nearest_donors(
    queries: DataFrame, donor_index: DataFrame, k: int
) -> DataFrame:
    """Return each zone's ``k`` nearest donors over its observed hours, with their scale factors.

    Distances are vectorized within each pivot, so only the top-k pairs are emitted as rows.
    """

    def match_group(zones: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        if zones.empty or donors.empty:
            return pd.DataFrame()
        donors = donors.sort_values("donor")
        zone_means = np.stack(zones["usual"])
        donor_means = np.stack(donors["offered"], axis=1)
        step = max(_PAIRS_PER_STEP // len(donors), 1)
        batches = (
            top_k(zone_means[i : i + step], donor_means)
            for i in range(0, len(zones), step)
        )
        indices, sq_dist, scale = map(np.concatenate, zip(*batches))
        pairs = zones[["zone", "rank"]].iloc[
            np.arange(len(zones)).repeat(indices.shape[1])
        ]
        donor_ids = donors["donor"].to_numpy()[indices.ravel()]
        return pairs.assign(
            donor=donor_ids, farness=sq_dist.ravel(), scale=scale.ravel()
        ).dropna()

    def top_k(
        zone_means: np.ndarray, donor_means: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        observed_rows = [np.flatnonzero(~np.isnan(means)) for means in zone_means.T]
        zone_norm = np.zeros((len(zone_means), 1))
        donor_norm, sq_dist = np.zeros((2, len(zone_means), donor_means.shape[1]))
        for hour, rows in enumerate(observed_rows):
            zone_norm[rows] += np.abs(zone_means[rows, hour, None])
            donor_norm[rows] += np.abs(donor_means[hour])
        donor_norm[donor_norm == 0] = np.nan
        shapes = zone_means / zone_norm
        for hour, rows in enumerate(observed_rows):
            sq_dist[rows] += (
                shapes[rows, hour, None] - donor_means[hour] / donor_norm[rows]
            ) ** 2
        indices = sq_dist.argsort(axis=1, kind="stable")[:, :k].copy()
        sq_dist, donor_norm = (
            np.take_along_axis(x, indices, axis=1) for x in (sq_dist, donor_norm)
        )
        return indices, sq_dist, zone_norm / donor_norm

    n_groups = ceil(F.count("*") / ZONES_PER_GROUP).alias("n_groups")
    group_counts = broadcast(queries.groupBy("pivot").agg(n_groups))
    zones = queries.join(group_counts, "pivot").select(
        "pivot",
        pmod(xxhash64("zone"), "n_groups").alias("group"),
        "zone",
        "rank",
        "usual",
    )
    all_salts = explode(sequence(lit(0), col("n_groups") - 1)).alias("group")
    donors = donor_index.join(group_counts, "pivot").select(
        "pivot", all_salts, "donor", "offered"
    )
    schema = "zone string, rank int, donor string, farness double, scale double"
    distance_window = Window.partitionBy("zone").orderBy("farness", "rank", "donor")
    return (
        zones.groupBy("pivot", "group")
        .cogroup(donors.groupBy("pivot", "group"))
        .applyInPandas(match_group, schema)
        .withColumn("place", row_number().over(distance_window))
        .where(col("place") <= k)
        .select("zone", "donor", "rank", "scale")
    )
