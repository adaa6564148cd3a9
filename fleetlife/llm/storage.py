"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlife.session import job_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs one task and not the whole lineage.  A join of two saved
    tables also leaves the optimiser free to split a hot key.
    """
    path = job_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
