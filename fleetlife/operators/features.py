"""The labelled, scaled and rolled feature tables the failure models train and score on.

Training table: every run-to-failure reading after a 45-row warm-up, with RUL,
the 30-cycle label, the 18 scaled base features, 15 rolling means and 15
rolling deviations, and a validation flag on the last 20% of each dataset's
rows in (unit_id, cycle) order.

Latest state: for each engine, its highest-cycle reading scaled and rolled over
its last five readings only.  This is what a scorer sees, and it is computed
from a partial top-5 per engine, never from the engine's full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import (FEATURE_COLUMNS, HORIZON, MODEL_INPUTS, ROLL_WIDTH, ROLLED,
                      SCALED, VALIDATION_SHARE, WARMUP_ROWS)
from .labels import label_from_rul, with_rul
from .scaling import minmax_apply, minmax_fit
from .windows import latest_n, mark_tail, rolling_stats, with_position


def fit_scaler(clean: DataFrame) -> DataFrame:
    """Per-dataset min-max statistics over all run-to-failure readings."""
    return minmax_fit(clean.filter(F.col("split") == "train"))


def scaled_readings(clean: DataFrame, fit: DataFrame) -> DataFrame:
    """Clean readings with the 25 features scaled by their dataset's fit."""
    return minmax_apply(clean.select("unit_id", "cycle", "dataset", "split", *SCALED[1:]), fit)


def scaled_readings_of(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """``rows`` (with ``dataset``, ``cycle`` and raw values) with the 25 features scaled."""
    return minmax_apply(rows, fit, features=[c for c in SCALED if c in rows.columns or c == "cycle_norm"])


def rolled_readings(scaled: DataFrame, width: int = ROLL_WIDTH) -> DataFrame:
    """Scaled readings with ``pos`` and the 30 rolling statistics."""
    return rolling_stats(with_position(scaled), ROLLED, width)


def training_features(clean: DataFrame, fit: DataFrame | None = None,
                      horizon: int = HORIZON, warmup: int = WARMUP_ROWS,
                      share: float = VALIDATION_SHARE, width: int = ROLL_WIDTH) -> DataFrame:
    """The training feature table (53 columns plus ``is_validation``)."""
    train = clean.filter(F.col("split") == "train")
    if fit is None:
        fit = minmax_fit(train)
    labelled = with_rul(train.select("unit_id", "cycle", "dataset", "split", *SCALED[1:]))
    labelled = labelled.withColumn("label1", label_from_rul(F.col("RUL"), horizon))
    rolled = rolled_readings(minmax_apply(labelled, fit), width)
    past_warmup = F.col("pos") > F.lit(warmup)
    counted = with_position(train.select("dataset", "unit_id", "cycle")).filter(past_warmup)
    split = mark_tail(rolled.filter(past_warmup), counted, "dataset", ("unit_id", "cycle"), share)
    return split.select(*FEATURE_COLUMNS, "is_validation")


def latest_state(clean: DataFrame, fit: DataFrame, n: int = ROLL_WIDTH,
                 width: int = ROLL_WIDTH, keys=("unit_id",), carry=()) -> DataFrame:
    """Each unit's highest-cycle row, scaled and rolled over its last ``n`` rows.

    Adds ``n_rows_seen`` (rows available, at most ``n``).  Rolling columns are
    NULL when fewer than ``width`` rows exist or a frame value is NULL.  The
    top-``n`` cut runs before the shuffle, so only ``n`` rows per unit move,
    and the rolling window reuses that partitioning.
    """
    keys = list(keys)
    extra = ["split"] if "split" in clean.columns else []
    last = latest_n(clean.select(*keys, "cycle", "dataset", *extra, *carry, *SCALED[1:]), n, keys=keys)
    scaled = minmax_apply(last, fit)
    w = Window.partitionBy(*keys).orderBy("cycle").rowsBetween(-(width - 1), 0)
    exprs = {}
    for c in ROLLED:
        full = F.count(F.col(c)).over(w) == F.lit(width)
        exprs[f"MA{c}"] = F.when(full, F.avg(c).over(w))
        exprs[f"STD{c}"] = F.when(full, F.stddev_samp(c).over(w))
    exprs["n_rows_seen"] = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return scaled.withColumns(exprs).filter(F.col("rank_from_end") == 1).drop("rank_from_end")


def test_latest_state(clean: DataFrame, rul_truth: DataFrame, fit: DataFrame,
                      horizon: int = HORIZON) -> DataFrame:
    """For each censored test unit, its latest scaled and rolled state with RUL and label."""
    test = clean.filter(F.col("split") == "test")
    state = latest_state(test, fit)
    state = with_rul(state, rul_truth)
    return state.withColumn("label1", label_from_rul(F.col("RUL"), horizon)).select(*FEATURE_COLUMNS)


def feature_vectors(features: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Model-ready rows: the ordered inputs as a single-precision array and an int label."""
    arr = F.array(*[F.col(c).cast("float") for c in inputs])
    cols = ["unit_id", "cycle", arr.alias("features"), F.col("label1").cast("int").alias("label")]
    if "is_validation" in features.columns:
        cols.append("is_validation")
    return features.select(*cols)


def complete_inputs(inputs=MODEL_INPUTS) -> F.Column:
    """True when none of the model inputs is NULL."""
    cond = F.lit(True)
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return cond
