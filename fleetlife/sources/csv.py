"""Headed CSV export of prepared tables, read back with their original types.

Doubles are written by Spark's shortest round-trip decimal form, so reading a
file back with the table's schema gives the very same values; NULL is written
as an empty field and read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_prepared_csv(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
       .option("emptyValue", "").csv(path))


def read_prepared_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.option("header", True).option("nullValue", "").option("mode", "FAILFAST")
            .schema(schema).csv(path))
