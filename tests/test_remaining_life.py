"""Remaining life: better than a constant on running engines, whatever is missing, and blind to the truth."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlife.operators import remaining_life as rl
from fleetlife.plans import remaining_life, sensors
from fleetlife.schema import SENSORS
from fleetlife.sources.tables import load


@pytest.fixture(scope="module")
def fitted(spark, sf_large, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("life"))
    remaining_life.fit_remaining_life(spark, sf_large, out)
    return out


def test_error_against_the_median_answer(spark, sf_large, fitted):
    found = remaining_life.predict_remaining_life(spark, sf_large, fitted).toPandas()
    assert found.unit_id.is_unique and len(found) == load(spark, sf_large, "readings").where("split = 'test'").select("unit_id").distinct().count()
    both = found.dropna(subset=["predicted_rul", "actual_rul"])
    error = (both.predicted_rul - both.actual_rul).abs().mean()
    assert len(both) >= 30 and error <= 0.7 * (both.actual_rul.median() - both.actual_rul).abs().mean()


def test_missing_and_spiked_values_still_give_an_answer(spark, sf_large, fitted):
    normal, model = spark.read.parquet(os.path.join(fitted, "normal")), PipelineModel.load(os.path.join(fitted, "model"))
    rows = sensors.clean(spark, sf_large, remaining_life.COLUMNS).where("split = 'test' and dataset = 'set01'")
    ids = [r.unit_id for r in rows.groupBy("unit_id").count().where("count > 20").orderBy("unit_id").limit(3).collect()]
    rows = rows.where(F.col("unit_id").isin(ids))
    plain = {r.unit_id: r.predicted_rul for r in rl.predicted_life(rows, normal, model).collect()}
    newest = F.col("cycle") == F.max("cycle").over(Window.partitionBy("unit_id"))
    spiked = rows.withColumn("s11", F.when(newest, F.col("s11") * 10).otherwise(F.col("s11")))
    for unit, life in {r.unit_id: r.predicted_rul for r in rl.predicted_life(spiked, normal, model).collect()}.items():
        assert life == pytest.approx(plain[unit], abs=25)
    nothing = rows.withColumns({s: F.lit(None).cast("double") for s in ("setting1", *SENSORS)})
    assert all(r.predicted_rul >= 0 for r in rl.predicted_life(nothing, normal, model).collect())
    # Too few readings, and a dataset in which no engine has failed.
    assert rl.predicted_life(rows.where("cycle < 4"), normal, model).where("predicted_rul is not null").count() == 0
    assert rl.predicted_life(rows.withColumn("dataset", F.lit("new")), normal, model).where("predicted_rul is not null").count() == 0


def test_constant_sensors_are_left_out(spark, sf_large, fitted):
    normal = spark.read.parquet(os.path.join(fitted, "normal")).where("dataset = 'set01'")
    assert normal.where("normal_s1.spread is not null or normal_s18.spread is not null").count() == 0
    assert normal.where("normal_s11.spread > 0").count() > 0
