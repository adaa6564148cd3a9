"""Loading the landed Parquet tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_with_names(spark: SparkSession, path: str, *names: str) -> DataFrame:
    """Read a partitioned table whose partition columns ``names`` are text, also where every value looks like a number."""
    schema = StructType([StructField(f.name, StringType() if f.name in names else f.dataType)
                         for f in spark.read.parquet(path).schema])
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (a ``<name>.parquet`` file or directory)."""
    return spark.read.parquet(table_path(folder, name))
