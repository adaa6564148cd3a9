"""Jobs that land raw text files as typed tables, with quarantine and per-file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir
from ..sources import text
from ..sources.tables import load


def ingest_sensor_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land reading lines: typed table written by dataset and split, then read back."""
    out = out_dir or job_dir(spark, "sensor_text")
    lines = load(spark, folder, "sensor_lines")
    paths = text.land_sensor_text(lines, out)
    return spark.read.schema(text.sensor_text(lines).schema).parquet(paths["readings"]).select(*text.TEXT_COLUMNS)


def ingest_truth_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land truth lines: one row per integer line, numbered by non-blank position."""
    out = out_dir or job_dir(spark, "truth_text")
    lines = load(spark, folder, "sensor_lines")
    paths = text.land_truth_text(lines, out)
    return spark.read.schema(text.truth_text(lines).schema).parquet(paths["truth"]).select(*text.TRUTH_COLUMNS)


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return text.file_report(load(spark, folder, "sensor_lines"))
