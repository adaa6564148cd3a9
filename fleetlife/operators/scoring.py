"""Scoring engines' latest states with a linear failure model.

A linear model is a column expression ``b + w . x`` over the 48 ordered
inputs, so batch scoring stays inside whole-stage code generation with no
Python.  Fitted MLlib models are applied with ``transform`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MODEL_INPUTS, ROLL_WIDTH
from .features import latest_state


def linear_margin(weights, intercept: float, inputs=MODEL_INPUTS) -> F.Column:
    """``intercept + sum(w_i * x_i)``; NULL when any input is NULL."""
    if len(weights) != len(inputs):
        raise ValueError(f"expected {len(inputs)} weights, got {len(weights)}")
    m = F.lit(float(intercept))
    for w, c in zip(weights, inputs):
        m = m + F.lit(float(w)) * F.col(c)
    return m


def sigmoid(x: F.Column) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def score_latest(clean: DataFrame, fit: DataFrame, weights, intercept: float,
                 keys=("unit_id",), n: int = ROLL_WIDTH, carry=()) -> DataFrame:
    """Score each unit's highest-cycle row, scaled and rolled over its last ``n`` rows.

    status: ``short`` under ``n`` rows, ``missing`` when an input is NULL,
    else ``ok``; margin and prediction are set only for ``ok``.
    """
    keys = list(keys)
    st = latest_state(clean, fit, n=n, keys=keys, carry=carry)
    margin = linear_margin(weights, intercept)
    status = (F.when(F.col("n_rows_seen") < n, F.lit("short"))
               .when(margin.isNull(), F.lit("missing")).otherwise(F.lit("ok")))
    s = st.select(*keys, *carry, "dataset", F.col("cycle").alias("last_cycle"), margin.alias("_m"),
                  status.alias("status"))
    ok = F.col("status") == "ok"
    return s.select(*keys, *carry, "dataset", "last_cycle", F.when(ok, F.col("_m")).alias("margin"),
                    F.when(ok, (F.col("_m") > 0).cast("int")).alias("prediction"), "status")


def top_k_per_group(df: DataFrame, group: str, order, k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group in ``order`` (no shared ranks); the cut runs before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)
