"""Saving and loading fitted scalers, so that scoring jobs apply the very same statistics.

The scaler is stored twice: as a Parquet table ``(dataset, feature, min, max)``
(exact doubles, readable by any tool) and as an MLlib ``PipelineModel`` whose
single ``SQLTransformer`` applies it, so that it can be chained in front of a
saved classifier.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from ..schema import SCALED


def _lit(v: float) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"


def _text(v: str) -> str:
    """A string literal, whatever quotes or backslashes ``v`` holds."""
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scaler_statement(rows, features=SCALED) -> str:
    """A ``SQLTransformer`` statement scaling ``features`` of ``__THIS__`` by dataset."""
    by = {}
    for r in rows:
        by.setdefault(r["dataset"], {})[r["feature"]] = (r["min"], r["max"])
    exprs = []
    for c in features:
        src = "CAST(cycle AS DOUBLE)" if c == "cycle_norm" else c
        arms = []
        for ds, fit in sorted(by.items()):
            lo, hi = fit.get(c, (None, None))
            if lo is None or hi is None:
                arms.append(f"WHEN dataset = {_text(ds)} THEN CAST(NULL AS DOUBLE)")
            elif lo == hi:
                arms.append(f"WHEN dataset = {_text(ds)} THEN {src} - {_lit(lo)}")
            else:
                arms.append(f"WHEN dataset = {_text(ds)} THEN ({src} - {_lit(lo)}) / {_lit(hi - lo)}")
        exprs.append(f"CASE {' '.join(arms)} END AS {c}")
    keep = f"* EXCEPT ({', '.join(c for c in features if c != 'cycle_norm')})"
    return f"SELECT {keep}, {', '.join(exprs)} FROM __THIS__"


def save_scaler(fit: DataFrame, path: str) -> None:
    """Write the fit table and a pipeline model applying it under ``path``."""
    fit.select("dataset", "feature", "min", "max").write.mode("overwrite").parquet(
        os.path.join(path, "scaler"))
    rows = fit.sparkSession.read.parquet(os.path.join(path, "scaler")).collect()
    model = PipelineModel(stages=[SQLTransformer(statement=scaler_statement(rows))])
    model.write().overwrite().save(os.path.join(path, "scaler_model"))


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "scaler"))


def load_scaler_model(path: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(path, "scaler_model"))
