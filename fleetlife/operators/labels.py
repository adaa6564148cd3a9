"""Remaining useful life (RUL) and the failure-horizon label.

Run-to-failure (train) engines fail at their last cycle, so RUL is the unit's
highest cycle minus the current one.  Censored (test) engines stop early; the
truth table says how many more cycles each would have run.  Units are matched
to truth by id, never by position.

Per-unit statistics are computed with a grouped aggregate (partial aggregation
before the shuffle, so a hot engine is cheap) and joined back with a
size-checked broadcast, so the reading table itself is never shuffled by unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import HORIZON
from .joins import join_small


def dedupe_truth(rul_truth: DataFrame) -> DataFrame:
    """Truth with exact repeats counted once: one row per (unit_id, dataset, more)."""
    return rul_truth.select("unit_id", "dataset", "more").dropDuplicates()


def unit_last_cycle(clean: DataFrame) -> DataFrame:
    """Highest cycle per unit, with its dataset and split."""
    return clean.groupBy("unit_id").agg(
        F.max("cycle").alias("last_cycle"),
        F.max_by("dataset", "cycle").alias("dataset"),
        F.max_by("split", "cycle").alias("split"),
    ).select("unit_id", "dataset", "split", "last_cycle")


def failure_cycle_per_unit(clean: DataFrame, rul_truth: DataFrame) -> DataFrame:
    """Per test unit: last observed cycle, truth's remaining cycles, failure cycle."""
    last = unit_last_cycle(clean.filter(F.col("split") == "test"))
    truth = dedupe_truth(rul_truth).groupBy("unit_id").agg(F.max("more").alias("more"))
    j = last.join(truth, "unit_id", "left")
    return j.select("unit_id", "dataset", "last_cycle", "more",
                    (F.col("last_cycle") + F.col("more")).alias("failure_cycle"))


def _failure_cycles(clean: DataFrame, rul_truth: DataFrame | None) -> DataFrame:
    """Per unit and split: the cycle at which it fails (NULL for test units without truth).

    Train rows fail at the unit's last train cycle; test rows at the unit's
    last test cycle plus the truth's remaining cycles.
    """
    last = clean.groupBy("unit_id", "split").agg(F.max("cycle").alias("_last"))
    if rul_truth is None:
        return last.select("unit_id", "split", F.col("_last").alias("_fail"))
    truth = dedupe_truth(rul_truth).groupBy("unit_id").agg(F.max("more").alias("_more"))
    j = last.join(truth, "unit_id", "left")
    fail = F.when(F.col("split") == "train", F.col("_last")).otherwise(
        F.col("_last") + F.col("_more"))
    return j.select("unit_id", "split", fail.alias("_fail"))


def with_rul(clean: DataFrame, rul_truth: DataFrame | None = None) -> DataFrame:
    """Add ``RUL`` to clean readings of either split.

    Train rows: unit's last train cycle minus cycle.  Test rows: last test
    cycle + truth's ``more`` minus cycle, NULL when the unit has no truth.  A
    frame holding only train rows may pass ``rul_truth=None``.
    """
    fail = _failure_cycles(clean, rul_truth)
    return join_small(clean, fail, ["unit_id", "split"], "left").withColumn(
        "RUL", F.col("_fail") - F.col("cycle")).drop("_fail")


def label_from_rul(rul: F.Column, horizon: int = HORIZON) -> F.Column:
    """1 when the engine fails within ``horizon`` cycles (inclusive), else 0; NULL RUL gives 0."""
    return F.when(rul <= F.lit(horizon), 1).otherwise(0).cast("int")


def rul_run_to_failure(clean: DataFrame) -> DataFrame:
    train = clean.filter(F.col("split") == "train")
    return with_rul(train).select("unit_id", "cycle", "RUL")


def rul_censored(clean: DataFrame, rul_truth: DataFrame) -> DataFrame:
    test = clean.filter(F.col("split") == "test")
    return with_rul(test, rul_truth).select("unit_id", "cycle", "RUL")


def label_horizon(clean: DataFrame, rul_truth: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """RUL and ``label1`` for every clean reading of both splits."""
    return (with_rul(clean.select("unit_id", "cycle", "split"), rul_truth)
            .withColumn("label1", label_from_rul(F.col("RUL"), horizon))
            .select("unit_id", "cycle", "split", "RUL", "label1"))
