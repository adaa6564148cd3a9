"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after ASCII white space is deleted.
Three tests of rising cost narrow the candidates: the length, a hash of the
first characters, and a digest of the full text.  Each test looks only at texts
that some other text still matches, so a text of unusual length or beginning
never has its full content hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.storage import saved

#: Slots of the tables that say which lengths and beginnings occur twice; their size bounds what is broadcast.
SLOTS = 1 << 20
PREFIX_CHARS = 200


def normalised(text: Column) -> Column:
    """The text without ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     carry: tuple[str, ...] = (), slots: int = SLOTS) -> DataFrame:
    """One row per row of ``docs``: ``key``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the one with the most characters before normalising stays,
    then the one with the smallest key.  Rows without a key lose ties.  Exactly
    one row of each group is ``kept``, also when rows share a key or have none.  A null
    text counts as empty; other columns are ignored, whatever their names; an
    empty table gives an empty result.  ``slots`` bounds the two broadcast
    tables: when more texts share a slot, more are hashed in full, and the
    result is the same.
    """
    clean = normalised(F.col(text))
    texts = docs.select(F.col(key).alias("_key"), F.struct(*carry).alias("_carry") if carry else F.lit(None).cast("struct<x:int>").alias("_carry"),
                        F.length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"), clean.alias("_clean"))
    begun = texts.select("_key", "_carry", "_chars", "_clean", F.length("_clean").alias("_length"),
                         F.xxhash64(F.substring("_clean", 1, PREFIX_CHARS)).alias("_prefix"))

    by_length = F.pmod("_length", F.lit(slots))
    by_prefix = F.pmod(F.xxhash64("_length", "_prefix"), F.lit(slots))
    sketch = saved(begun.select(by_length.alias("_ls"), by_prefix.alias("_ps")), "text-lengths")
    lengths = sketch.groupBy("_ls").count().where("count > 1").select("_ls")
    prefixes = (sketch.join(F.broadcast(lengths), "_ls", "left_semi")
                .groupBy("_ps").count().where("count > 1").select("_ps", F.lit(True).alias("_shared")))

    hashed = saved(begun.withColumn("_ps", by_prefix).join(F.broadcast(prefixes), "_ps", "left")
                   .select("_key", "_carry", "_chars", "_length", F.monotonically_increasing_id().alias("_row"),
                           F.when(F.col("_shared"), F.unhex(F.sha2("_clean", 256))).alias("_digest")), "text-digests")
    rivals = hashed.where("_digest is not null")
    best = F.min(F.struct(-F.col("_chars"), F.col("_key").isNull(), F.col("_key").alias("keep"), F.col("_row").alias("row")))
    groups = saved(rivals.groupBy("_digest").agg(best.alias("_best"), F.count("*").alias("group_size")), "text-groups")

    alone = hashed.where("_digest is null").select(
        "_key", "_carry", F.col("_key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    shared = rivals.join(groups, "_digest").select("_key", "_carry", F.col("_best.keep").alias("keep_id"), "group_size",
                                                  (F.col("_row") == F.col("_best.row")).alias("kept"))
    return alone.unionByName(shared).select(
        F.col("_key").alias(key), *[F.col(f"_carry.{c}").alias(c) for c in carry],
        "keep_id", "group_size", "kept")
