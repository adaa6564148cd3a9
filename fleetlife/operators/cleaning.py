"""Cleaning landed readings into one trustworthy row per engine and cycle.

Landed readings repeat exactly, arrive late and out of order, and sometimes come
again as corrected re-sends of the same (unit_id, cycle) with a later
``received_at``.  The clean table keeps, for each pair, the row that arrived
last.  NaN sensor values become NULL so that ordering and aggregates treat them
as missing rather than as the largest number.

The deduplication groups on (unit_id, cycle), so even an engine that holds a
large share of all rows spreads over many tasks; map-side partial aggregation
drops exact repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import READING_VALUES, READINGS_COLUMNS


def nan_to_null(df: DataFrame, cols=READING_VALUES) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols})


def clean_readings(readings: DataFrame, columns=None) -> DataFrame:
    """One row per (unit_id, cycle): the latest received version, NaN as NULL.

    Ties on the latest ``received_at`` between different values resolve to the
    largest row in column order, so the result never depends on input order.
    ``columns`` narrows the output (keys are always kept), so a job that needs
    only keys and a few values reads and shuffles only those columns.
    """
    cols = READINGS_COLUMNS if columns is None else [
        c for c in READINGS_COLUMNS if c in set(columns) | {"unit_id", "cycle"}]
    vals = [c for c in cols if c in READING_VALUES]
    df = nan_to_null(readings.select(*dict.fromkeys(cols + ["received_at"])), vals)
    others = [c for c in cols if c not in ("unit_id", "cycle", "received_at")]
    best = F.max(F.struct(F.col("received_at"), *[F.col(c) for c in others])).alias("_best")
    out = (df.groupBy("unit_id", "cycle").agg(best)
             .select("unit_id", "cycle", *[F.col(f"_best.{c}").alias(c) for c in others],
                     F.col("_best.received_at").alias("received_at")))
    return out.select(*cols)


def cleaning_report(readings: DataFrame) -> DataFrame:
    """Counts of what cleaning removes: exact repeats and superseded re-sends.

    Returns one row: ``n_input``, ``n_exact_repeats`` (rows identical to an
    earlier one), ``n_superseded`` (distinct versions replaced by a later
    arrival) and ``n_clean``.
    """
    df = nan_to_null(readings.select(*READINGS_COLUMNS))
    per_row = df.groupBy(*READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy("unit_id", "cycle").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.agg(
        F.sum("rows").alias("n_input"),
        (F.sum("rows") - F.sum("versions")).alias("n_exact_repeats"),
        (F.sum("versions") - F.count(F.lit(1))).alias("n_superseded"),
        F.count(F.lit(1)).alias("n_clean"),
    )


def merge_increment(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a landed batch into a clean table, keyed by (unit_id, cycle).

    A new pair is inserted; an existing pair is replaced when the batch row
    arrived later.  Merging the same batch twice gives the same table, and the
    result equals cleaning the union of everything landed so far.
    """
    return clean_readings(existing.select(*READINGS_COLUMNS).unionByName(
        batch.select(*READINGS_COLUMNS)))


def merge_counts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """How a batch changes a clean table: inserted, replaced and unchanged keys."""
    new = clean_readings(batch).select("unit_id", "cycle",
                                       F.col("received_at").alias("_new_at"))
    old = existing.select("unit_id", "cycle", F.col("received_at").alias("_old_at"))
    j = new.join(old, ["unit_id", "cycle"], "left")
    return j.agg(
        F.count_if(F.col("_old_at").isNull()).alias("n_inserted"),
        F.count_if(F.col("_new_at") > F.col("_old_at")).alias("n_replaced"),
        F.count_if(F.col("_new_at") <= F.col("_old_at")).alias("n_unchanged"),
    )


MERGE_PARTS = 64


def _part(df: DataFrame, parts: int) -> DataFrame:
    return df.withColumn("_part", F.pmod(F.xxhash64("unit_id"), F.lit(parts)).cast("int"))


def write_clean_table(clean: DataFrame, path: str, parts: int = MERGE_PARTS) -> None:
    """Store a clean table hash-partitioned by unit, the layout :func:`merge_into` updates in place."""
    _part(clean.select(*READINGS_COLUMNS), parts).write.mode("overwrite").partitionBy("_part").parquet(path)


def read_clean_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*READINGS_COLUMNS)


def merge_into(spark, path: str, batch: DataFrame, staging: str, parts: int = MERGE_PARTS) -> DataFrame:
    """Merge a landed batch into the stored clean table at ``path``, rewriting only touched partitions.

    Only the hash partitions holding the batch's units are read, merged
    (latest arrival wins) and overwritten, with dynamic partition overwrite;
    the rest of the table is not touched.  Returns the counts of inserted,
    replaced and unchanged keys.  Merging the same batch again changes nothing.
    """
    b = _part(clean_readings(batch), parts)
    touched = [r[0] for r in b.select("_part").distinct().collect()]
    old = spark.read.parquet(path).filter(F.col("_part").isin(touched))
    counts = merge_counts(old.select(*READINGS_COLUMNS), b.select(*READINGS_COLUMNS))
    counts = spark.createDataFrame([counts.first()], counts.schema)
    merged = _part(clean_readings(old.select(*READINGS_COLUMNS).unionByName(b.select(*READINGS_COLUMNS))), parts)
    merged.write.mode("overwrite").partitionBy("_part").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("_part").parquet(path))
    return counts
