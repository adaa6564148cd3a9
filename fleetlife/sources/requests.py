"""Scoring requests in column-split JSON form: ``{"columns": [...], "index": [...], "data": [[...], ...]}``.

Decoding keeps every value as the text of its JSON token and matches values to
columns by name, so reordered columns, extra columns (such as free-text notes)
and JSON nulls are handled without failing the whole request.  Encoding packs
an engine's last rows into one body per engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import READING_VALUES, REQUEST_COLUMNS

BODY_SCHEMA = T.StructType([
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("index", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
])

DECODED_COLUMNS = (["request_id", "sent_at", "pos", "idx", "unit_id", "cycle"] + READING_VALUES
                   + ["status"])


def _value(row: F.Column, columns: F.Column, name: str) -> F.Column:
    i = F.array_position(columns, F.lit(name))
    return F.when(i > 0, F.try_element_at(row, i.cast("int")))


def decode_split_json(requests: DataFrame, body: str = "body", keys=("request_id", "sent_at"),
                      check_columns: bool = False) -> DataFrame:
    """One row per data row of each body (``pos``, ``idx`` and the 26 values by name).

    A body that is not an object with ``columns``, ``index`` and ``data``
    gives one row with ``pos`` 0, status ``bad_json`` and NULL values.
    """
    keys = list(keys)
    parsed = F.from_json(F.col(body), BODY_SCHEMA, {"mode": "PERMISSIVE"})
    d = requests.withColumn("_j", parsed)
    ok = (F.col("_j").isNotNull() & F.col("_j.columns").isNotNull()
          & F.col("_j.index").isNotNull() & F.col("_j.data").isNotNull())
    d = d.withColumn("_ok", ok).withColumn(
        "_rows", F.when(F.col("_ok"), F.col("_j.data"))
                  .otherwise(F.array(F.lit(None).cast(T.ArrayType(T.StringType())))))
    # When every request needs an answer, one without data rows keeps a row of NULLs.
    rows = F.posexplode_outer("_rows") if check_columns else F.posexplode("_rows")
    e = d.select(*keys, "_ok", "_j", rows.alias("pos", "_row"))
    cols = F.col("_j.columns")
    out = {"idx": F.when(F.col("_ok"), F.try_element_at(F.col("_j.index"), (F.col("pos") + 1).cast("int"))
                         .try_cast("long")),
           "unit_id": _value(F.col("_row"), cols, "id").try_cast("double").try_cast("long"),
           "cycle": _value(F.col("_row"), cols, "cycle").try_cast("double").try_cast("long")}
    for c in READING_VALUES:
        out[c] = _value(F.col("_row"), cols, c).try_cast("double")
    out["status"] = F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("bad_json"))
    extra = []
    if check_columns:
        out["bad_columns"] = F.col("_ok") & missing_columns(cols)
        extra = ["bad_columns"]
    return e.withColumns(out).select(*keys, F.col("pos").cast("int"), *DECODED_COLUMNS[3:], *extra)


def missing_columns(columns: F.Column, needed=REQUEST_COLUMNS) -> F.Column:
    """True when any needed name is absent from ``columns``."""
    cond = F.lit(False)
    for c in needed:
        cond = cond | ~F.array_contains(columns, F.lit(c))
    return cond


def encode_split_json(rows: DataFrame, unit: str = "unit_id", order: str = "cycle") -> DataFrame:
    """One body per unit from its rows (already limited to the rows to send), in ``order``."""
    values = [F.col(unit).cast("double")] + [F.col(c).cast("double") for c in REQUEST_COLUMNS[1:]]
    g = rows.groupBy(unit).agg(F.sort_array(F.collect_list(
        F.struct(F.col(order).alias("_o"), F.array(*values).alias("_v")))).alias("_r"))
    k = F.size("_r")
    body = F.to_json(F.struct(
        F.array(*[F.lit(c) for c in REQUEST_COLUMNS]).alias("columns"),
        F.sequence(F.lit(0), k - 1).alias("index"),
        F.transform("_r", lambda r: r["_v"]).alias("data")))
    return g.select(unit, k.cast("int").alias("n_rows"), body.alias("body"))
