"""Exact percentiles of many columns at once, of groups too large for one task.

A sketch of a column gives two bounds that enclose a wanted rank.  The next
round counts what lies below them and sketches what lies between them.  When
few values are between, the sketch has kept them all, and the wanted one is
read from it.  Each round leaves about one value in two hundred, and no task
ever holds more than a small sketch for each group and column, so nothing is
sorted and no values are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import job_dir
from .joins import join_small

#: Values that a sketch keeps unchanged; it holds three times as many at most.
HELD = 1_000
#: Steps at which a sketch is read: several for each value that it keeps, so that none is passed over.
STEPS = 4 * HELD
#: Steps from a rank to its bounds, a few times the sketch's usual error. A rank that still falls outside is looked for there in the next round.
MARGIN = STEPS // 400


def stored(df: DataFrame) -> DataFrame:
    path = job_dir(df.sparkSession, "order_statistics")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _long(wide: DataFrame, keys: Sequence[str], entries: dict[str, dict[str, Column]]) -> DataFrame:
    """One row for each of ``entries``: the ``keys``, the columns named in it, and the fields of the struct column that it is called after."""
    fields = {name: wide.schema[name].dataType.names for name in entries}
    return wide.select(*keys, F.inline(F.array(*[
        F.struct(*[v.alias(k) for k, v in more.items()], *[F.col(name)[f].alias(f) for f in fields[name]]) for name, more in entries.items()])))


def _judged(wanted: DataFrame, held: int) -> DataFrame:
    """``wanted`` with the ``found`` values of its ranks, null where still unknown, and closer bounds ``lo`` and ``hi``.

    ``less`` values are under ``lo``, ``below`` are not over it, ``upto`` are not over ``hi``, and ``sketch`` has those between.
    """
    d = wanted.withColumn("inside", F.kll_sketch_get_n_double("sketch"))
    d = d.withColumn("steps", F.when(F.col("inside") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit([i / STEPS for i in range(STEPS + 1)]))))
    first, last = F.get("ranks", F.lit(0)), F.element_at("ranks", -1)
    over = F.col("below") + F.col("inside")

    def step(rank: Column) -> Column:
        return F.floor((rank - F.col("below") + 0.5) / F.col("inside") * STEPS).cast("int")

    def value(rank: Column) -> Column:
        return (F.when(rank < F.col("less"), None).when(rank < F.col("below"), F.col("lo"))
                 .when(rank < over, F.when(F.col("inside") <= held, F.get("steps", step(rank)))).when(rank < F.col("upto"), F.col("hi")))

    lower, higher = first < F.col("less"), last >= F.col("upto")
    lo = (F.when(lower, float("-inf")).when(higher, F.col("hi")).when(first < F.col("below"), F.col("lo"))
           .otherwise(F.get("steps", F.greatest(step(first) - MARGIN, F.lit(0)))))
    hi = (F.when(lower, F.col("lo")).when(higher, float("nan")).when(last >= over, F.col("hi"))
           .otherwise(F.get("steps", F.least(step(last) + MARGIN, F.lit(STEPS)))))
    return d.withColumns({"found": F.array(value(first), value(last)), "_lo": lo, "_hi": hi}).drop("lo", "hi").withColumnsRenamed({"_lo": "lo", "_hi": "hi"})


def column_percentiles(rows: DataFrame, keys: Sequence[str], shares: Sequence[float], columns: Sequence[str], held: int = HELD) -> DataFrame:
    """``keys``, ``column`` and ``percentiles``, one for each of ``shares``, interpolated between neighbouring values.

    There is a row for each group and each of ``columns``.  Null values don't
    count, NaN is the greatest value, and a group with a null key, or without
    values in a column, gets no row for it.  The table is read once for each
    round, so pass a stored one.
    """
    held = min(held, HELD)
    rows = rows.dropna(subset=list(keys)).select(*keys, *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
    wide = rows.groupBy(*keys).agg(*[F.struct(F.count(f"_{i}").alias("n"), F.kll_sketch_agg_double(f"_{i}", HELD).alias("sketch")).alias(f"_{i}")
                                     for i in range(len(columns))])
    groups = stored(_long(wide, keys, {f"_{i}": {"column": F.lit(c)} for i, c in enumerate(columns)}).where("n > 0"))
    one = [*keys, "column"]

    spot = F.col("share") * (F.col("n") - 1)
    nothing = F.lit(0).cast("long")
    wanted = groups.select(*one, "n", "sketch", F.posexplode(F.lit(list(shares))).alias("at", "share")).select(
        *one, "at", F.array_distinct(F.array(F.floor(spot), F.ceil(spot))).alias("ranks"), (spot - F.floor(spot)).alias("part"), "sketch",
        nothing.alias("less"), nothing.alias("below"), F.col("n").alias("upto"), F.lit(float("-inf")).alias("lo"), F.lit(float("nan")).alias("hi"))
    spans = [(i, c, at) for i, c in enumerate(columns) for at in range(len(shares))]
    unknown = F.exists("found", lambda x: x.isNull())
    found = []
    while True:
        judged = _judged(wanted, held)
        found.append(judged.where(~unknown).select(*one, "at", (F.col("found")[0] + (F.col("found")[1] - F.col("found")[0]) * F.col("part")).alias("value")))
        closer = stored(judged.where(unknown).select(*one, "at", "ranks", "part", "lo", "hi"))
        if closer.isEmpty():
            break
        bounds = closer.groupBy(*keys).agg(F.array(*[F.max(F.when((F.col("column") == c) & (F.col("at") == at), F.struct("lo", "hi"))) for _, c, at in spans]).alias("bounds"))
        lo, hi = ([F.col("bounds")[k][end] for k in range(len(spans))] for end in ("lo", "hi"))
        between = join_small(rows, bounds, keys).select("*", *[F.when((F.col(f"_{i}") > lo[k]) & (F.col(f"_{i}") < hi[k]), F.col(f"_{i}")).alias(f"_in{k}")
                                                              for k, (i, _, _) in enumerate(spans)])
        wide = between.groupBy(*keys).agg(*[F.struct(F.count_if(F.col(f"_{i}") < lo[k]).alias("less"), F.count_if(F.col(f"_{i}") <= lo[k]).alias("below"),
                                                     F.count_if(F.col(f"_{i}") <= hi[k]).alias("upto"), F.kll_sketch_agg_double(f"_in{k}", HELD).alias("sketch")).alias(f"_{k}")
                                            for k, (i, _, _) in enumerate(spans)])
        counted = stored(_long(wide, keys, {f"_{k}": {"column": F.lit(c), "at": F.lit(at)} for k, (_, c, at) in enumerate(spans)}))
        wanted = closer.join(counted, [*one, "at"])

    values = found[0]
    for more in found[1:]:
        values = values.unionByName(more)
    return values.groupBy(*one).agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("percentiles"))
