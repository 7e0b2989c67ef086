"""Compare the per-zone forecast accuracy of the baseline, robust and learned models."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonewatt.functions.times import is_before
from zonewatt.learning.load_model import LoadModel
from zonewatt.learning.robust_profile import robust_profile
from zonewatt.operators.backtests import compare_methods
from zonewatt.operators.baseline import Baseline
from zonewatt.schemas import READING_COLUMNS
from zonewatt.workspace import Materializer, materialize, create_scratch_folder


def compare_models(
    load_weather: DataFrame, cutoff: dt.date, materializer: Materializer = materialize
) -> DataFrame:
    """Train the baseline, robust and learned models before ``cutoff`` and evaluate on the rest.

    Zones without training readings are excluded, and ties go to the simpler model.
    ``load_weather`` is scanned several times, so pass a materialized DataFrame. ``materializer``
    persists the profiles.
    """
    training = load_weather.filter(is_before(cutoff))
    profiles = {
        "baseline": Baseline.fit(training, materializer),
        "robust": Baseline.from_cells(
            materializer(robust_profile(training)), materializer
        ),
    }
    learned_model = LoadModel.fit(
        training, create_scratch_folder(training.sparkSession, "model")
    )
    forecasts = learned_model.predict(load_weather, since=cutoff).select(
        *READING_COLUMNS, col("pred_mw").alias("pred_learned")
    )
    for name, profile in profiles.items():
        predictions = profile.predict(forecasts).drop("tier")
        forecasts = predictions.withColumnRenamed("pred_mw", f"pred_{name}")
    return compare_methods(forecasts.dropna(), [*profiles, "learned"])
