"""A delay model that isn't linear: boosted regression trees on top of the linear fit.

The trees learn what the linear model leaves over, from the same nine features. Each leaf moves its
training rows towards their own mean, so the squared error over the training rows can only fall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.operators.model import INDICATOR_CONDITIONS, NUMERIC_FEATURES, fit_delay_model, load_delay_model, predicted_delay
from flightwx.schemas import FLIGHT_TRIP_KEY


def _numbered(linear: DataFrame, features: DataFrame) -> DataFrame:
    """``features`` with the weather condition as a number, the linear prediction and what it leaves over."""
    condition = F.coalesce(F.array_position(F.array(*map(F.lit, INDICATOR_CONDITIONS)), F.col("weather_main")), F.lit(0)).cast("double")
    return (features.withColumn("condition", condition).withColumn("linear", predicted_delay(linear, features))
            .withColumn("left", F.col("label") - F.col("linear")))


def fit_boosted_delay_model(features: DataFrame, model_path: str, trees: int = 12, depth: int = 4, leaf: int = 50) -> bool:
    """Fit on the training rows (``is_test`` false) and save the model in the new folder ``model_path``. False, with
    nothing but the linear part saved, if there are no training rows. leaf: rows in a leaf, at least."""
    linear = fit_delay_model(features, f"{model_path}/linear")
    if not linear.first()["n_train"]:
        return False
    inputs = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "condition"], outputCol="inputs")
    boosted = GBTRegressor(featuresCol="inputs", labelCol="left", predictionCol="correction", maxIter=trees, maxDepth=depth, minInstancesPerNode=leaf, seed=1)
    rows = _numbered(linear, features.where(~F.col("is_test")))
    PipelineModel([inputs, boosted.fit(inputs.transform(rows))]).write().save(f"{model_path}/trees")
    return True


def predict_delay_boosted(features: DataFrame, model_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every row of ``features`` with the prediction of the model saved in ``model_path``."""
    linear = load_delay_model(features.sparkSession, f"{model_path}/linear")
    scored = PipelineModel.load(f"{model_path}/trees").transform(_numbered(linear, features))
    return scored.select(*FLIGHT_TRIP_KEY, "label", "is_test", (F.col("linear") + F.col("correction")).alias("predicted_delay"), *keep)
