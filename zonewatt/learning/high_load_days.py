"""Predict the probability that a zone's daily peak load falls in its top quartile."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from zonewatt.functions.numbers import clamp
from zonewatt.functions.times import is_before
from zonewatt.learning.load_model import LoadModel
from zonewatt.operators.load import filter_on_the_hour
from zonewatt.operators.load_quality import FULL_DAY_HOURS
from zonewatt.operators.ranking import Quantile, exact_quantiles
from zonewatt.workspace import materialize, save_parquet

MIN_TRAINING_DAYS = 14
HIGH_PEAK = Quantile(75)
# Margins are clamped to this fraction of a zone's scale, since larger ones add no confidence.
_MAX_MARGIN = 0.25


def predict_high_load_days(
    load_weather: DataFrame, cutoff: dt.date, path: str
) -> DataFrame:
    """Return the threshold, label and ``probability`` per complete zone-day from ``cutoff`` on.

    The load model forecasts each day's peak from its weather and the preceding days. A logistic
    regression then maps that peak's margin over the zone's threshold to a probability. Both models
    are trained on days before ``cutoff`` and saved under ``path``.
    """
    model = LoadModel.fit(load_weather.filter(is_before(cutoff)), f"{path}/load_model")
    predictions = model.predict(load_weather).withColumn(
        "is_training", is_before(cutoff)
    )
    daily = materialize(_aggregate_full_days(predictions))
    quantiles = exact_quantiles(
        daily.filter("is_training"), ["zone"], "peak_mw", {"high": HIGH_PEAK}
    )
    thresholds = quantiles.filter(col("n") >= MIN_TRAINING_DAYS).select(
        "zone", col("high").alias("threshold_mw")
    )
    margin = (col("pred_peak_mw") - col("threshold_mw")) / col("scale")
    examples = (
        daily.join(save_parquet(thresholds, f"{path}/thresholds"), "zone")
        .withColumn("is_high", col("peak_mw") > col("threshold_mw"))
        .withColumn("margin", clamp(margin, -_MAX_MARGIN, _MAX_MARGIN))
    )
    return (
        _with_probability(examples, f"{path}/classifier")
        .filter(~col("is_training"))
        .select("zone", "date", "threshold_mw", "is_high", "probability")
    )


def _aggregate_full_days(predictions: DataFrame) -> DataFrame:
    return (
        filter_on_the_hour(predictions)
        .groupBy(
            "zone", col("timestamp").cast("date").alias("date"), "is_training", "scale"
        )
        .agg(
            count("*").alias("n_hours"),
            F.max("load_mw").alias("peak_mw"),
            F.max("pred_mw").alias("pred_peak_mw"),
        )
        .filter(col("n_hours") >= FULL_DAY_HOURS)
    )


def _with_probability(examples: DataFrame, path: str) -> DataFrame:
    if examples.isEmpty():
        return examples.withColumn("probability", lit(None).cast("double"))
    features = VectorAssembler(inputCols=["margin"], outputCol="features").transform(
        examples
    )
    training = features.filter("is_training").withColumn(
        "label", col("is_high").cast("double")
    )
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(training).write().overwrite().save(
        path
    )
    predictions = LogisticRegressionModel.load(path).transform(features)
    return predictions.withColumn("probability", vector_to_array(col("probability"))[1])
