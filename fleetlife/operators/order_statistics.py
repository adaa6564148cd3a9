"""Exact percentiles of groups too large for one task.

The value of a wanted rank is closed in between two bounds.  A sketch of what
lies between them gives closer ones, and one count tells how many values are
below.  When few values are left, they are sorted.  Each round shrinks a group
at least sixty times, and no task ever holds more than a sketch or HELD values of
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .column_percentiles import column_percentiles
from .column_percentiles import stored as _stored
from .joins import join_small

#: Values of a group that are sorted in one task.
HELD = 10_000
#: Steps of the sketch. Its error is far below one of them, and no quartile lies on the edge of a step, so both of its neighbours share one.
STEPS, ACCURACY = 255, 10_000


def exact_percentiles(values: DataFrame, keys: list[str], shares: list[float], held: int = HELD, columns: list[str] | None = None) -> DataFrame:
    """``keys`` and ``percentiles``, one for each of ``shares``, interpolated between neighbouring values.

    ``values`` has the ``keys``, none of them null, and a column ``value`` without
    NaN; null values don't count, and a group without values gets no row.  The
    table is read several times, so pass a stored one.  With ``columns``, the
    values are in these instead, and the result has a row for each ``column``;
    this suits many columns and few ``shares``.
    """
    if columns is not None:
        return column_percentiles(values, keys, shares, columns)
    values = values.select(*keys, F.col("value").cast("double")).where("value is not null")
    groups = _stored(values.groupBy(*keys).agg(F.count("*").alias("n")))
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(*[f(F.lit(p) * (F.col("n") - 1)).cast("long") for f in (F.floor, F.ceil)]) for p in shares])))
    nothing = F.lit(None).cast("double")
    # The value of a rank is either known, or one of the ``inside`` values strictly between ``lo`` and ``hi``; ``below`` values are smaller than those.
    wanted = _stored(groups.select(*keys, F.explode(ranks).alias("rank"), nothing.alias("lo"), nothing.alias("hi"),
                                   F.lit(0).cast("long").alias("below"), F.col("n").alias("inside"), nothing.alias("value")))
    crowded = F.col("known").isNull() & (F.col("inside") > held)
    between = (F.col("lo").isNull() | (F.col("value") > F.col("lo"))) & (F.col("hi").isNull() | (F.col("value") < F.col("hi")))
    wanted = wanted.withColumnRenamed("value", "known")
    while wanted.where(crowded).count():
        # Ranks between the same bounds share their sketch and their count.
        spans = wanted.where(crowded).groupBy(*keys, "below", "inside", "lo", "hi").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
        sketched = join_small(values, spans, keys).where(between).groupBy(*keys, "ranks", "below", "inside", "lo", "hi").agg(
            F.percentile_approx("value", [i / STEPS for i in range(STEPS + 1)], ACCURACY).alias("steps")).withColumn("rank", F.explode("ranks"))
        step = F.floor((F.col("rank") - F.col("below")) / F.col("inside") * STEPS).cast("int")
        # One step more on either side covers the sketch's error.
        closer = _stored(sketched.select(*keys, "rank", F.when(step > 0, F.get("steps", step - 1)).otherwise(F.col("lo")).alias("lo"),
                                         F.when(step < STEPS - 1, F.get("steps", step + 2)).otherwise(F.col("hi")).alias("hi")).groupBy(
                                             *keys, "lo", "hi").agg(F.array_sort(F.collect_list("rank")).alias("ranks")))
        counted = join_small(values, closer, keys).groupBy(*keys, "ranks", "lo", "hi").agg(
            F.count_if(F.col("value") < F.col("lo")).alias("less"), F.count_if(F.col("value") <= F.col("lo")).alias("below"), F.count_if(between).alias("inside")).withColumn(
            "rank", F.explode("ranks")).drop("ranks")
        # Values that equal a bound are settled here, however many they are.
        known = F.when((F.col("rank") >= F.col("less")) & (F.col("rank") < F.col("below")), F.col("lo")).when(
            F.col("rank") >= F.col("below") + F.col("inside"), F.col("hi"))
        wanted = _stored(wanted.where(~crowded).unionByName(counted.withColumn("known", known).drop("less")))
    spans = wanted.where("known is null").groupBy(*keys, "below", "lo", "hi").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    few = join_small(values, spans, keys).where(between).groupBy(*keys, "ranks", "below", "lo", "hi").agg(
        F.sort_array(F.collect_list("value")).alias("all")).withColumn("rank", F.explode("ranks"))
    found = few.select(*keys, "rank", F.get("all", (F.col("rank") - F.col("below")).cast("int")).alias("value")).unionByName(
        wanted.where("known is not null").select(*keys, "rank", F.col("known").alias("value")))
    by_rank = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def interpolated(share: float):
        spot = F.lit(share) * (F.col("n") - 1)
        low, high = (F.element_at("at", f(spot).cast("long")) for f in (F.floor, F.ceil))
        return low + (high - low) * (spot - F.floor(spot))

    return groups.join(by_rank, keys).select(*keys, F.array(*[interpolated(p) for p in shares]).alias("percentiles"))
