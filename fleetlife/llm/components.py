"""Connected components of a link table by alternating star contractions.

Each round replaces links by shorter ones: first every node hands its larger
neighbours to its smallest neighbour, then its smaller ones.  The links left at
the end join each node to the smallest node of its component.  The links and the
smallest neighbours are saved tables, so a node with very many links is dealt
out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.storage import saved


def _settled(links: DataFrame) -> bool:
    """Whether every link leads straight to a root: no node has a second link beside the one to its root."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").count() == 0


def component_roots(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``; the result has a row ``node``, ``root`` for every node but the roots.

    The root is the smallest node that can be reached.  Links of a node to
    itself and links with a null end count for nothing.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest-neighbours")
        large = saved(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = saved(large.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        links = saved(large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
