"""Sensor spikes: values far above what is typical at the same operating condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import SENSORS, SETTINGS
from .joins import join_small
from .order_statistics import exact_percentiles

CONDITION = ["dataset", *[f"near_{s}" for s in SETTINGS]]
#: How many times the typical value a spike exceeds.
FACTOR = 5.0


def with_condition(clean: DataFrame) -> DataFrame:
    """``clean`` with each setting rounded to the nearest whole number."""
    return clean.withColumns({f"near_{s}": F.round(s).cast("long") for s in SETTINGS})


def typical_values(clean: DataFrame) -> DataFrame:
    """One row per operating condition: ``typical``, a map from sensor to the median of its absolute values.

    Readings with a missing setting have no condition and don't count.
    """
    rows = with_condition(clean).dropna(subset=CONDITION)
    medians = exact_percentiles(rows.select(*CONDITION, *[F.abs(s).alias(s) for s in SENSORS]), CONDITION, [0.5], columns=SENSORS)
    return medians.groupBy(*CONDITION).agg(F.map_from_entries(F.collect_list(F.struct("column", F.col("percentiles")[0]))).alias("typical"))


def _spiked(sensor: str, factor: float) -> Column:
    usual = F.try_element_at("typical", F.lit(sensor))
    return (usual > 0) & (F.abs(sensor) > factor * usual)


def sensor_spikes(clean: DataFrame, typical: DataFrame, factor: float = FACTOR) -> DataFrame:
    """One row per spike: ``unit_id``, ``cycle``, ``sensor``, its ``value``, the ``typical`` one and their ``ratio``."""
    rows = join_small(with_condition(clean), typical, CONDITION)
    found = [F.when(_spiked(s, factor), F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value"), F.col("typical")[s].alias("typical"))) for s in SENSORS]
    return rows.select("unit_id", "cycle", F.inline(F.filter(F.array(*found), lambda x: x.isNotNull()))).withColumn("ratio", F.abs("value") / F.col("typical"))


def without_spikes(clean: DataFrame, typical: DataFrame, factor: float = FACTOR) -> DataFrame:
    """All of ``clean`` with each spike as NULL."""
    rows = join_small(with_condition(clean), typical, CONDITION, "left")
    return rows.withColumns({s: F.when(~F.coalesce(_spiked(s, factor), F.lit(False)), F.col(s)) for s in SENSORS}).select(*clean.columns)
