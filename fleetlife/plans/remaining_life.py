"""Jobs that predict how many cycles running engines have left."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels
from ..operators import remaining_life as rl
from ..schema import SENSORS
from ..session import job_dir
from ..sources.tables import load
from . import sensors

COLUMNS = ["dataset", "split", "setting1", *SENSORS]

def fit_remaining_life(spark: SparkSession, folder: str, out: str) -> None:
    """Learn from all run-to-failure engines, and save what is normal and the fitted model under ``out``."""
    train = sensors.clean(spark, folder, COLUMNS).where("split = 'train'")
    rl.normal_values(train).write.parquet(os.path.join(out, "normal"))
    normal = spark.read.parquet(os.path.join(out, "normal"))
    rl.training_stretches(train, normal).write.parquet(os.path.join(out, "stretches"))
    rl.remaining_life_pipeline().fit(spark.read.parquet(os.path.join(out, "stretches"))).write().save(os.path.join(out, "model"))


def predict_remaining_life(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Remaining cycles of every running engine by a saved model, next to the true number where it is known.

    Without ``model_dir`` a model is fitted on the folder's failed engines first.
    """
    out = model_dir or job_dir(spark, "remaining_life")
    if model_dir is None:
        fit_remaining_life(spark, folder, out)
    test = sensors.clean(spark, folder, COLUMNS).where("split = 'test'")
    found = rl.predicted_life(test, spark.read.parquet(os.path.join(out, "normal")), PipelineModel.load(os.path.join(out, "model")))
    truth = labels.dedupe_truth(load(spark, folder, "rul_truth")).groupBy("unit_id").agg(F.max("more").alias("actual_rul"))
    return found.join(truth, "unit_id", "left")
