"""Exact percentiles against sorting, with so few values held that every group is narrowed."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from fleetlife.operators import column_percentiles, order_statistics
from fleetlife.operators.order_statistics import exact_percentiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("held", [3, 10_000])
def test_same_as_sorting(spark, held):
    draw = np.random.default_rng(5)
    groups = {"wide": draw.normal(size=4000) * 10.0 ** draw.integers(-9, 9, 4000), "ties": np.repeat([1.0, 2.0, 2.5, 7.0], [700, 900, 3, 600]),
              "one": np.array([4.5]), "same": np.full(500, -2.0), "two": np.array([1.0, 2.0]), "mostly": np.append(np.full(999, 5.0), [1.0, 9.0, 9.5])}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("none", None), ("one", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "name string, value double").repartition(4), ["name"], SHARES, held).collect()
    assert len(found) == len(groups)
    for r in found:
        assert r.percentiles == pytest.approx(np.quantile(groups[r.name], SHARES).tolist(), rel=1e-12), r.name


def test_empty_table(spark):
    assert exact_percentiles(spark.createDataFrame([], "name string, value double"), ["name"], SHARES).count() == 0


def test_neighbouring_ranks_are_counted_together(spark, monkeypatch):
    stored, keep = [], order_statistics._stored
    monkeypatch.setattr(order_statistics, "_stored", lambda df: stored.append(keep(df)) or stored[-1])
    values = spark.range(10_000).select(F.lit("a").alias("k"), F.col("id").cast("double").alias("value"))
    got = order_statistics.exact_percentiles(values, ["k"], [0.25, 0.5, 0.75], held=1000).first().percentiles
    assert got == [2499.75, 4999.5, 7499.25]
    assert sorted(r.ranks for df in stored if "ranks" in df.columns for r in df.collect()) == [[2499, 2500], [4999, 5000], [7499, 7500]]


def test_ranks_outside_their_bounds_are_found(spark, monkeypatch):
    monkeypatch.setattr(column_percentiles, "MARGIN", 0)
    values = spark.range(2000).select(F.lit("a").alias("k"), (F.col("id") * 791 % 2000).cast("double").alias("value"))
    assert exact_percentiles(values, ["k"], [0.25, 0.75], columns=["value"]).first().percentiles == [499.75, 1499.25]


def test_columns_and_odd_values(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("a", 1.0, -inf), ("a", 2.0, 4.0), ("a", nan, inf), ("a", None, 5.0), ("b", None, 3.0), (None, 1.0, 1.0)]
    found = exact_percentiles(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], [0.5], columns=["x", "y"])
    assert sorted((r.k, r.column, r.percentiles) for r in found.collect()) == [("a", "x", [2.0]), ("a", "y", [4.5]), ("b", "y", [3.0])]
