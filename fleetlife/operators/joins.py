"""Joins of a large table to a per-key summary.

Summaries (per unit, per dataset, per block) are joined back without a
broadcast hint.  Adaptive execution measures the summary after its shuffle
and broadcasts it only when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; above that the join stays
sort-merge, and skewed partitions of the large side are split.  This keeps the
size check at run time, where the size is known, without an extra job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """``big.join(small)``; the broadcast choice is left to the runtime size check."""
    return big.join(small, on, how)
