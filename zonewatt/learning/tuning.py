"""Hyperparameter tuning for the load model using time series cross-validation."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from zonewatt.functions.numbers import sum_columns
from zonewatt.functions.times import is_before
from zonewatt.learning.load_model import (
    FEATURES,
    WEATHER_FEATURES,
    LoadModel,
    Hyperparameters,
    ZoneProfiles,
    contributions,
    fit_weights,
)
from zonewatt.operators.columns import union_by_name
from zonewatt.session import run_concurrently
from zonewatt.workspace import save_parquet, create_scratch_folder

CANDIDATES = tuple(
    Hyperparameters(penalty, features)
    for features in (FEATURES, WEATHER_FEATURES)
    for penalty in (0.0, 0.03)
)


def tune_load_model(
    load_weather: DataFrame,
    cutoff: dt.date,
    path: str,
    candidates: Sequence[Hyperparameters] = CANDIDATES,
    n_folds: int = 3,
    fold_days: int = 7,
) -> DataFrame:
    """Score each candidate on the last weeks before ``cutoff``, then refit and save the best.

    Each fold is forecast by a model trained only on earlier readings. The result has one row per
    candidate; ``cv_error`` is its mean absolute error normalized by zone scale. If no fold can be
    scored, the first candidate is selected. ``load_weather`` should be materialized.
    """
    fold_ends = [cutoff - dt.timedelta(fold * fold_days) for fold in range(n_folds)]
    fold_scores = run_concurrently(
        load_weather.sparkSession,
        *(
            partial(_score_fold, load_weather, end, fold_days, candidates)
            for end in fold_ends
        ),
    )
    scores = save_parquet(
        union_by_name(fold_scores)
        .groupBy("candidate", "penalty", "features")
        .agg(
            count_if(col("n_readings") > 0).alias("n_folds"),
            F.sum("n_readings").alias("n_readings"),
            try_divide(F.sum("total_error"), F.sum("n_readings")).alias("cv_error"),
        ),
        f"{path}/scores",
    )
    best_index = (
        scores.orderBy(col("cv_error").asc_nulls_last(), "candidate").first().candidate
    )
    LoadModel.fit(load_weather.filter(is_before(cutoff)), path, candidates[best_index])
    return scores.withColumn("chosen", col("candidate") == best_index)


def _score_fold(
    load_weather: DataFrame,
    end: dt.date,
    days: int,
    candidates: Sequence[Hyperparameters],
) -> DataFrame:
    start = end - dt.timedelta(days)
    training = load_weather.filter(is_before(start))
    profiles = ZoneProfiles.fit(
        training, create_scratch_folder(training.sparkSession, "fold")
    )
    weights = fit_weights(profiles.features(training), candidates)

    def score_candidate(index: int, params: Hyperparameters) -> Column:
        forecast = sum_columns(contributions(weights[index]).values())
        return struct(
            lit(index).alias("candidate"),
            lit(float(params.penalty)).alias("penalty"),
            lit(",".join(params.features)).alias("features"),
            count("*").alias("n_readings"),
            F.sum(F.abs(forecast - col("load_mw")) / col("scale")).alias("total_error"),
        )

    scores = array(
        *(score_candidate(index, params) for index, params in enumerate(candidates))
    )
    validation = profiles.features(load_weather.filter(is_before(end)), since=start)
    return validation.agg(scores.alias("scores")).select(inline("scores"))
