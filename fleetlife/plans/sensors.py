"""Jobs over the engine reading tables of a data folder.

Each job takes a Spark session and the folder holding the landed tables
(``readings``, ``rul_truth`` ...) and returns a DataFrame.  Jobs that persist
results write them under the session's checkpoint folder and return the
written table read back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, features, labels, profile, scaling, spikes, windows
from ..schema import (FEATURE_COLUMNS, HORIZON, READING_VALUES, READINGS_COLUMNS, ROLLED, SCALED,
                      SEQUENCE_LENGTH, WARMUP_ROWS)
from ..session import job_dir
from ..sources.tables import load, read_with_names


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "readings")


def truth(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "rul_truth")


# Columns that identify a reading's engine, cycle, dataset and split.
KEYS = ["unit_id", "cycle", "dataset", "split"]
# Keys plus the settings and sensors, enough to fit and apply the scaler.
VALUES = KEYS + READING_VALUES


def clean(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Clean readings of the folder, optionally narrowed to ``columns``."""
    return cleaning.clean_readings(readings(spark, folder), columns)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One trustworthy row per engine and cycle (latest arrival wins, NaN as NULL)."""
    return clean(spark, folder)


def clean_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of exact repeats and superseded re-sends removed by cleaning."""
    return cleaning.cleaning_report(readings(spark, folder))


def rul_run_to_failure(spark: SparkSession, folder: str) -> DataFrame:
    return labels.rul_run_to_failure(clean(spark, folder, KEYS))


def rul_censored(spark: SparkSession, folder: str) -> DataFrame:
    return labels.rul_censored(clean(spark, folder, KEYS), truth(spark, folder))


def failure_cycle_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    return labels.failure_cycle_per_unit(clean(spark, folder, KEYS), truth(spark, folder))


def label_horizon(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    return labels.label_horizon(clean(spark, folder, KEYS), truth(spark, folder), horizon)


def minmax_fit(spark: SparkSession, folder: str) -> DataFrame:
    return features.fit_scaler(clean(spark, folder, VALUES))


def minmax_apply(spark: SparkSession, folder: str) -> DataFrame:
    c = clean(spark, folder, VALUES)
    scaled = features.scaled_readings(c, features.fit_scaler(c))
    return scaled.select("unit_id", "cycle", "dataset", *SCALED)


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    return scaling.constant_columns(minmax_fit(spark, folder))


def unit_last_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return labels.unit_last_cycle(clean(spark, folder, KEYS))


def unit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.unit_row_counts(clean(spark, folder, KEYS))


def distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_units(readings(spark, folder))


def unit_last_label(spark: SparkSession, folder: str) -> DataFrame:
    lab = label_horizon(spark, folder).filter(F.col("split") == "test")
    return lab.groupBy("unit_id").agg(F.max("cycle").alias("last_cycle"),
                                      F.max_by("label1", "cycle").alias("label1"))


def filter_min_history(spark: SparkSession, folder: str, n: int = SEQUENCE_LENGTH) -> DataFrame:
    return profile.filter_min_history(clean(spark, folder), n)


def latest_reading_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    return windows.latest_n(clean(spark, folder), 1).select(*READINGS_COLUMNS)


def latest_n_readings(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    cols = READINGS_COLUMNS[:26]
    return windows.latest_n(clean(spark, folder, VALUES), n).select(
        *cols, F.col("rank_from_end").cast("int"))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    c = clean(spark, folder, VALUES)
    scaled = features.scaled_readings(c, features.fit_scaler(c))
    rolled = features.rolled_readings(scaled)
    return rolled.select("unit_id", "cycle", *[f"MA{s}" for s in ROLLED],
                         *[f"STD{s}" for s in ROLLED])


def trim_warmup(spark: SparkSession, folder: str, k: int = WARMUP_ROWS) -> DataFrame:
    train = clean(spark, folder, KEYS).filter(F.col("split") == "train").select("unit_id", "cycle")
    return windows.trim_warmup(windows.with_position(train), k).select("unit_id", "cycle", "pos")


def split_tail_rows(spark: SparkSession, folder: str, share: float = 0.2,
                    k: int = WARMUP_ROWS) -> DataFrame:
    train = (clean(spark, folder, KEYS).filter(F.col("split") == "train")
             .select("unit_id", "cycle", "dataset"))
    kept = windows.trim_warmup(windows.with_position(train), k).withColumn(
        "_tpos", F.col("pos") - k)
    s = windows.tail_split(kept, "dataset", ("unit_id", "cycle"), share)
    return s.select("dataset", "unit_id", "cycle", F.col("_gpos").alias("pos"), "is_validation")


def write_training_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> str:
    """Build and write the scaler, constant-column report and training features.

    Returns the output folder, holding ``clean_training_readings``, ``scaler``,
    ``constant_columns`` and ``training_features`` (partitioned by dataset) as
    Parquet.  Every later step reads the clean readings, so the landed ones
    are sorted out once.
    """
    out = out_dir or job_dir(spark, "training_features")
    cleaned = os.path.join(out, "clean_training_readings")
    c = clean(spark, folder, VALUES).where("split = 'train'")
    c.write.mode("overwrite").parquet(cleaned)
    c = spark.read.schema(c.schema).parquet(cleaned)
    fit = features.fit_scaler(c)
    fit.write.mode("overwrite").parquet(os.path.join(out, "scaler"))
    fit = spark.read.parquet(os.path.join(out, "scaler"))
    scaling.constant_columns(fit).write.mode("overwrite").parquet(
        os.path.join(out, "constant_columns"))
    feats = features.training_features(c, fit)
    feats.write.mode("overwrite").partitionBy("dataset").parquet(
        os.path.join(out, "training_features"))
    return out


def read_training_features(spark: SparkSession, out: str) -> DataFrame:
    df = read_with_names(spark, os.path.join(out, "training_features"), "dataset")
    return df.select(*FEATURE_COLUMNS, "is_validation")


def prepare_training_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The labelled, scaled, rolled training table with its validation flag (written, then read)."""
    return read_training_features(spark, write_training_features(spark, folder, out_dir))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The training table as a lazy plan (nothing written)."""
    return features.training_features(clean(spark, folder, VALUES))


def prepare_test_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest scaled and rolled state of each censored test unit, with RUL and label."""
    c = clean(spark, folder, VALUES)
    return features.test_latest_state(c, truth(spark, folder), features.fit_scaler(c))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    c = clean(spark, folder, KEYS)
    lab = labels.with_rul(c, truth(spark, folder)).withColumn(
        "label1", labels.label_from_rul(F.col("RUL")))
    return profile.label_distribution(lab)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    train = training_features(spark, folder)
    test = prepare_test_latest_state(spark, folder)
    return profile.table_shape({"training_features": train, "test_latest": test},
                               n_columns=len(FEATURE_COLUMNS))


def preview_features(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return training_features(spark, folder).orderBy("unit_id", "cycle").limit(n)


def describe_columns(spark: SparkSession, folder: str, approx: bool = False) -> DataFrame:
    """Summary of every column of the scaled training readings, per dataset."""
    c = clean(spark, folder, VALUES)
    train = c.filter(F.col("split") == "train")
    scaled = features.scaled_readings(train, features.fit_scaler(c))
    lab = labels.with_rul(scaled).withColumn("label1", labels.label_from_rul(F.col("RUL")))
    columns = ["cycle", "RUL", "label1"] + SCALED
    if not approx:  # exact quartiles read the table several times
        path = job_dir(spark, "described")
        lab.select("dataset", *columns).write.parquet(path)
        lab = spark.read.parquet(path)
    return profile.describe(lab, columns, group="dataset", approx=approx)


def describe_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    return describe_columns(spark, folder, approx=True)


def export_prepared_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table as headed CSV and read it back with its original types."""
    from ..sources.csv import read_prepared_csv, write_prepared_csv
    feats = prepare_training_features(spark, folder)
    path = os.path.join(out_dir or job_dir(spark, "prepared_csv"), "csv")
    write_prepared_csv(feats, path)
    return read_prepared_csv(spark, path, feats.schema)


def persist_fitted_scaler(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the per-dataset scaler (and a pipeline model applying it) and load both back."""
    from ..sources.persist import load_scaler, save_scaler
    path = out_dir or job_dir(spark, "scaler")
    save_scaler(minmax_fit(spark, folder), path)
    return scaling.with_range_used(load_scaler(spark, path))


def merge_readings_increment(spark: SparkSession, folder: str, cutoff=None,
                             out_dir: str | None = None) -> DataFrame:
    """Store the readings landed before ``cutoff`` as a clean table, then merge the rest in place.

    Without a cutoff, the median arrival time of the table is used.  The
    merge counts (inserted, replaced, unchanged keys) are written beside the
    table; the merged table is returned.
    """
    out = out_dir or job_dir(spark, "merge_increment")
    r = readings(spark, folder)
    if cutoff is None:
        cutoff = r.agg(F.percentile_approx("received_at", 0.5).alias("c")).first()["c"]
    table = os.path.join(out, "clean")
    cleaning.write_clean_table(cleaning.clean_readings(r.filter(F.col("received_at") < F.lit(cutoff))), table)
    counts = cleaning.merge_into(spark, table, r.filter(F.col("received_at") >= F.lit(cutoff)),
                                 os.path.join(out, "staging"))
    counts.write.mode("overwrite").parquet(os.path.join(out, "merge_counts"))
    return cleaning.read_clean_table(spark, table)


def screen_sensor_spikes(spark: SparkSession, folder: str, factor: float = spikes.FACTOR, out_dir: str | None = None) -> DataFrame:
    """Sensor values more than ``factor`` times the median at their operating condition.

    The clean readings without them are written to ``screened`` under ``out_dir``,
    ready for fitting a scaler.
    """
    out = out_dir or job_dir(spark, "sensor_spikes")
    clean(spark, folder).write.parquet(os.path.join(out, "clean"))
    rows = spark.read.parquet(os.path.join(out, "clean"))
    spikes.typical_values(rows).write.parquet(os.path.join(out, "typical"))
    typical = spark.read.parquet(os.path.join(out, "typical"))
    spikes.without_spikes(rows, typical, factor).write.parquet(os.path.join(out, "screened"))
    return spikes.sensor_spikes(rows, typical, factor)
