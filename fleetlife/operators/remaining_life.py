"""Remaining life as a number of cycles, learned from engines that ran to failure.

Sensor values are compared with what is normal in their dataset at the same
operating condition, so one regression serves the whole fleet.  A reading that
is missing or far outside counts as unknown, and averages over stretches of
cycles fill the gap.  Stretches are counted back from an engine's last cycle:
the newest one of a running engine looks like those of failed engines, whose
remaining life is known.  All steps are grouped aggregates with partial sums, so
an engine with very many readings spreads over many tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import ROLL_WIDTH, SENSORS
from .joins import join_small

#: Cycles of a stretch, and how many stretches the long average takes.
STRETCH, LONG = 10, 5
#: Quartile distances from the median beyond which a value is a spike.
SPIKE = 12.0
INPUTS = ["age", *[f"now_{s}" for s in SENSORS], *[f"long_{s}" for s in SENSORS]]


def condition() -> Column:
    """The operating condition of a reading: its first setting, without the jitter."""
    return F.round("setting1").cast("long")


def normal_values(train: DataFrame) -> DataFrame:
    """Median and quartile distance of each sensor per dataset and condition, from run-to-failure readings.

    A sensor that doesn't change gets no quartile distance, and so never becomes
    an input.  Sketches of bounded size are merged, however many readings there are.
    """
    quartiles = train.groupBy("dataset", condition().alias("condition")).agg(
        *[F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in SENSORS])
    return quartiles.select("dataset", "condition", *[
        F.struct(F.col(s)[1].alias("median"), F.nullif(F.col(s)[2] - F.col(s)[0], F.lit(0.0)).alias("spread")).alias(f"normal_{s}") for s in SENSORS])


def stretches(clean: DataFrame, normal: DataFrame, newest_only: bool = False) -> DataFrame:
    """One row per engine and stretch of STRETCH cycles: ``unit_id``, ``remaining``, ``n`` and INPUTS.

    ``remaining`` is the number of cycles from the end of the stretch to the
    engine's last one; with ``newest_only`` just the stretches that end there are
    made.  An input without any value is 0, which is what is normal.
    """
    last = clean.groupBy("unit_id").agg(F.max("cycle").alias("last"))
    rows = join_small(clean.select("unit_id", "dataset", "cycle", condition().alias("condition"), *SENSORS), last, "unit_id")
    rows = rows.withColumn("back", F.floor((F.col("last") - F.col("cycle")) / STRETCH))
    if newest_only:
        rows = rows.where(F.col("back") < LONG)
    rows = join_small(rows, normal, ["dataset", "condition"], "left")
    off = {s: (F.col(s) - F.col(f"normal_{s}.median")) / F.col(f"normal_{s}.spread") for s in SENSORS}
    means = rows.groupBy("unit_id", "last", "back").agg(F.count("*").alias("n"), *[F.avg(F.when(F.abs(v) <= SPIKE, v)).alias(s) for s, v in off.items()])
    # Each stretch also belongs to the long averages of the stretches after it.
    spread = means.withColumn("end", F.explode(F.sequence(F.greatest(F.col("back") - LONG + 1, F.lit(0)), F.lit(0) if newest_only else F.col("back"))))
    own = F.col("end") == F.col("back")
    found = spread.groupBy("unit_id", "last", "end").agg(
        F.sum(F.when(own, F.col("n"))).alias("n"), *[F.max(F.when(own, F.col(s))).alias(f"now_{s}") for s in SENSORS], *[F.avg(s).alias(f"long_{s}") for s in SENSORS])
    remaining = F.col("end") * STRETCH
    return found.where("n is not null").select("unit_id", "n", remaining.cast("double").alias("remaining"), (F.col("last") - remaining).cast("double").alias("age"),
                                               *[F.coalesce(c, F.lit(0.0)).alias(c) for c in INPUTS[1:]])


def remaining_life_pipeline(trees: int = 60, depth: int = 8, seed: int = 42) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed, labelCol="remaining", weightCol="weight", featuresCol="features")])


def training_stretches(train: DataFrame, normal: DataFrame) -> DataFrame:
    """Stretches of failed engines. Every engine weighs the same, however long it ran."""
    rows = stretches(train, normal)
    return join_small(rows, rows.groupBy("unit_id").agg((1 / F.count("*")).alias("weight")), "unit_id")


def predicted_life(test: DataFrame, normal: DataFrame, model) -> DataFrame:
    """``unit_id``, ``dataset``, ``last_cycle`` and ``predicted_rul`` of every running engine.

    The prediction is NULL where no engine of the dataset has failed yet, or
    where there are fewer than ROLL_WIDTH readings.
    """
    units = test.groupBy("unit_id").agg(F.max_by("dataset", "cycle").alias("dataset"), F.max("cycle").alias("last_cycle"), F.count("*").alias("readings"))
    known = normal.select("dataset").distinct().withColumn("known", F.lit(True))
    scored = model.transform(stretches(test, normal, newest_only=True).where("remaining = 0")).select("unit_id", "prediction")
    enough = F.col("known") & (F.col("readings") >= ROLL_WIDTH)
    return join_small(units, known, "dataset", "left").join(scored, "unit_id", "left").select(
        "unit_id", "dataset", "last_cycle", F.when(enough, F.greatest("prediction", F.lit(0.0))).alias("predicted_rul"))
