"""Impute weather condition codes from the other measures."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    when,
)

from zonewatt.functions.numbers import is_finite
from zonewatt.functions.times import is_before
from zonewatt.operators.weather import get_latest_observations, get_measure_names
from zonewatt.schemas import POINT_KEY
from zonewatt.workspace import materialize, save_parquet

# Sentinel below any real measurement, so a single tree split isolates missing values.
_MISSING = -1e4


def _with_features(observations: DataFrame) -> DataFrame:
    feature_columns = {
        f"input_{name}": when(is_finite(col(name)), col(name)).otherwise(_MISSING)
        for name in get_measure_names(observations)
        if name != "coco"
    }
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    return assembler.transform(observations.withColumns(feature_columns))


@dataclass(frozen=True)
class ConditionModel:
    """A decision tree classifier and its mapping from class index to condition code."""

    codes: Sequence[float]
    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(
        cls, training: DataFrame, path: str, max_depth: int = 7
    ) -> "ConditionModel":
        """Train on labelled observations, then save and reload the model."""
        classes = training.agg(sort_array(collect_set("coco")))
        codes = save_parquet(classes.toDF("codes"), f"{path}/codes").first().codes
        if len(codes) > 1:
            label = array_position(lit(codes), col("coco")) - 1
            label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(codes)}}
            labelled = _with_features(training).withColumn(
                "label", label.cast("double")
            )
            examples = labelled.withMetadata("label", label_metadata)
            tree = DecisionTreeClassifier(maxDepth=max_depth, maxBins=128, seed=0).fit(
                examples
            )
            tree.write().overwrite().save(f"{path}/tree")
        return cls.load(training.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConditionModel":
        """Load a saved model. No tree is needed when there are fewer than two codes."""
        codes = spark.read.parquet(f"{path}/codes").first().codes
        tree = (
            DecisionTreeClassificationModel.load(f"{path}/tree")
            if len(codes) > 1
            else None
        )
        return cls(codes, tree)

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add the predicted code as ``pred_coco``, or null if the training data had no codes."""
        if self.tree is None:
            predictions = observations.withColumn("prediction", lit(0))
        else:
            tree = self.tree.setRawPredictionCol("").setProbabilityCol("")
            predictions = tree.transform(_with_features(observations))
        code = get(lit(self.codes).cast("array<double>"), col("prediction").cast("int"))
        return predictions.select(*observations.columns, code.alias("pred_coco"))


def impute_condition_codes(
    observations: DataFrame, cutoff: dt.date, path: str
) -> DataFrame:
    """Train on labelled observations before ``cutoff`` and predict codes for all other rows."""
    latest = materialize(get_latest_observations(observations).drop("issued_at"))
    is_training = col("coco").isNotNull() & is_before(cutoff, "time")
    model = ConditionModel.fit(latest.filter(is_training), path)
    return model.predict(latest.filter(~is_training)).select(
        *POINT_KEY, "time", "coco", "pred_coco"
    )
