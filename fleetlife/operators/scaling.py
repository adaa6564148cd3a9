"""Per-dataset min-max scaling fitted on run-to-failure readings.

The fit is one grouped aggregate per dataset (partial aggregation, a handful of
output rows).  Applying it is a join of each reading to its dataset's single
row of statistics, which is broadcast: its size is the number of datasets.

Scaled value: ``(x - min) / (max - min)``; when ``max = min`` the column is
constant in training and the value becomes ``x - min``.  Values outside the
fitted range are not clipped, and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import SCALED


def _with_cycle_norm(df: DataFrame) -> DataFrame:
    if "cycle_norm" in df.columns:
        return df
    return df.withColumn("cycle_norm", F.col("cycle").cast("double"))


def minmax_fit(train: DataFrame, features=SCALED) -> DataFrame:
    """One row per (dataset, feature) with the min and max over non-NULL values."""
    df = _with_cycle_norm(train)
    aggs = []
    for c in features:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"),
                 F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    wide = df.groupBy("dataset").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"min_{c}").alias("min"),
                                 F.col(f"max_{c}").alias("max")) for c in features])
    return wide.select("dataset", F.inline(entries))


def scaler_wide(fit: DataFrame, features=SCALED) -> DataFrame:
    """The long fit table pivoted to one row per dataset: ``min_<f>``, and the divisor ``range_<f>``, 1 for a constant column."""
    aggs = []
    for c in features:
        aggs += [F.max(F.when(F.col("feature") == c, F.col("min"))).alias(f"min_{c}"),
                 F.max(F.when(F.col("feature") == c, F.col("max"))).alias(f"max_{c}")]
    wide = fit.groupBy("dataset").agg(*aggs)
    ranges = {f"range_{c}": F.when(F.col(f"max_{c}") == F.col(f"min_{c}"), F.lit(1.0)).otherwise(F.col(f"max_{c}") - F.col(f"min_{c}"))
              for c in features}
    return wide.withColumns(ranges).drop(*[f"max_{c}" for c in features])


def minmax_apply(df: DataFrame, fit: DataFrame, features=SCALED) -> DataFrame:
    """Scale ``features`` of every row with its own dataset's fitted statistics, joined by dataset.

    The divisor is settled once for each dataset, so a row costs one
    subtraction and one division for each feature.
    """
    wide = scaler_wide(fit, features)
    j = _with_cycle_norm(df).join(F.broadcast(wide), "dataset", "left")
    scaled = {c: (F.col(c).cast("double") - F.col(f"min_{c}")) / F.col(f"range_{c}") for c in features}
    drop = [f"min_{c}" for c in features] + [f"range_{c}" for c in features]
    return j.withColumns(scaled).drop(*drop)


def constant_columns(fit: DataFrame) -> DataFrame:
    """Features whose training minimum equals their maximum, with that value."""
    return (fit.filter(F.col("min") == F.col("max"))
               .select("dataset", "feature", F.col("min").alias("value")))


def with_range_used(fit: DataFrame) -> DataFrame:
    """The fit with the divisor it applies: ``max - min``, or 1 for a constant column."""
    return fit.withColumn(
        "range_used", F.when(F.col("max") == F.col("min"), F.lit(1.0))
                       .otherwise(F.col("max") - F.col("min")))
