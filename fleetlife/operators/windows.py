"""Row-ordered windows over each engine's readings that stay parallel for hot engines.

Readings of one engine form a series ordered by cycle; windows count rows and
ignore gaps in the cycle numbers.  A plain ``Window.partitionBy('unit_id')``
sends all rows of an engine to one task, and one engine may hold a large share
of all rows.  The functions here therefore work in two bounded steps:

1. ``with_position`` numbers every row within its unit (1-based ``pos``).
   Rows are grouped into blocks of ``cycle_block`` cycles; block sizes are
   counted with a partial aggregate, their running offsets come from a window
   over that small table, and a ``row_number`` within (unit, block) finishes
   the numbering.  No task sees more than one block of one unit.
2. ``trailing`` computes frame aggregates over the current and the previous
   ``width - 1`` rows.  Rows are regrouped into blocks of ``pos_block``
   positions, and the last ``width - 1`` rows of each block are copied into the
   next one as a halo, so every frame is complete inside one partition.

Top-n per unit (latest rows) uses ``row_number() <= n``, which Spark plans as a
partial top-n before the shuffle, so it needs no blocking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_small

CYCLE_BLOCK = 4096
POS_BLOCK = 4096


def with_position(df: DataFrame, keys=("unit_id",), order: str = "cycle",
                  cycle_block: int = CYCLE_BLOCK, with_count: bool = False,
                  tiebreak=()) -> DataFrame:
    """Add ``pos``, the 1-based row number by ``order`` (then ``tiebreak``) within ``keys``.

    ``order`` is numeric; ``(order, *tiebreak)`` must be unique within
    ``keys`` (true for clean readings by cycle).  With ``with_count`` the
    unit's row count is added as ``n_rows``.
    """
    keys = list(keys)
    d = df.withColumn("_cb", F.floor(F.col(order) / F.lit(cycle_block)))
    counts = d.groupBy(*keys, "_cb").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if with_count:
        offs = offs.withColumn("n_rows", F.sum("_cnt").over(Window.partitionBy(*keys)))
    offs = offs.drop("_cnt")
    j = join_small(d, offs, keys + ["_cb"])
    rn = F.row_number().over(Window.partitionBy(*keys, "_cb").orderBy(order, *tiebreak))
    return j.withColumn("pos", (F.col("_off") + rn).cast("long")).drop("_cb", "_off")


def trailing(df: DataFrame, keys, width: int, exprs: dict[str, Column],
             pos_block: int = POS_BLOCK) -> DataFrame:
    """Add ``exprs`` evaluated over a frame of the current and ``width - 1`` previous rows.

    ``df`` must carry ``pos`` from :func:`with_position`.  Each expression is a
    window aggregate written against the frame ``frame_window(keys)``; build
    them with :func:`frame`.
    """
    keys = list(keys)
    block = max(pos_block, 4 * width)
    blk = F.floor((F.col("pos") - 1) / F.lit(block))
    off = F.pmod(F.col("pos") - 1, F.lit(block))
    base = df.withColumn("_pb", blk).withColumn("_halo", F.lit(False))
    halo = (df.filter(off >= F.lit(block - (width - 1)))
              .withColumn("_pb", blk + 1).withColumn("_halo", F.lit(True)))
    both = base.unionByName(halo) if width > 1 else base
    out = both.withColumns(exprs)
    return out.filter(~F.col("_halo")).drop("_pb", "_halo")


def frame(keys, width: int) -> Window:
    """The trailing frame used inside :func:`trailing`."""
    return (Window.partitionBy(*list(keys), "_pb").orderBy("pos")
                  .rowsBetween(-(width - 1), 0))


def rolling_stats(df: DataFrame, cols, width: int = 5, keys=("unit_id",),
                  pos_block: int = POS_BLOCK) -> DataFrame:
    """``MA<c>`` and ``STD<c>``: mean and sample deviation over ``width`` rows.

    Both are NULL unless all ``width`` values of the frame are present, so a
    unit's first ``width - 1`` rows and any frame touching a NULL give NULL.
    The values are taken with ``lag`` (offset reads in one window pass) and
    combined with an exact two-pass mean and deviation; NULL propagates
    through the arithmetic.
    """
    order = Window.partitionBy(*list(keys), "_pb").orderBy("pos")
    # A row's values move together: a lag of its own for each of them takes three times as long.
    lags = {f"_l{k}": F.lag(F.struct(*cols), k).over(order) for k in range(1, width)}
    out = trailing(df, keys, width, lags, pos_block)
    values = {c: [F.col(c)] + [F.col(f"_l{k}")[c] for k in range(1, width)] for c in cols}
    # Deviations refer to the finished means; with each mean written out in them, a row would compute it ten times.
    out = out.withColumns({f"MA{c}": sum(xs[1:], xs[0]) / F.lit(float(width)) for c, xs in values.items()})
    exprs = {}
    for c, xs in values.items():
        off = [(x - F.col(f"MA{c}")) * (x - F.col(f"MA{c}")) for x in xs]
        exprs[f"STD{c}"] = F.sqrt(sum(off[1:], off[0]) / F.lit(float(width - 1)))
    return out.withColumns(exprs).drop(*lags)


def latest_n(df: DataFrame, n: int, keys=("unit_id",), order: str = "cycle",
             rank_col: str = "rank_from_end") -> DataFrame:
    """Each unit's rows with the ``n`` highest ``order`` values, ranked from the end."""
    w = Window.partitionBy(*list(keys)).orderBy(F.col(order).desc())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def trim_warmup(df: DataFrame, k: int, keys=("unit_id",)) -> DataFrame:
    """Drop each unit's first ``k`` rows (needs ``pos``)."""
    return df.filter(F.col("pos") > F.lit(k))


def tail_split(df: DataFrame, group: str, order_keys, share: float,
               tail_is_floor: bool = True, out: str = "is_validation") -> DataFrame:
    """Mark the tail of each ``group`` in ``order_keys`` order as validation.

    ``order_keys`` is (unit column, within-unit order column).  The global
    position ``_gpos`` = rows of earlier units in the group + the row's
    position within (group, unit); the per-unit counts are totalled on a small
    table instead of running a window over all rows of the group.  With
    ``tail_is_floor`` the last ``floor(share n)`` rows are validation;
    otherwise the first ``floor((1 - share) n)`` rows train.
    """
    unit, order = order_keys
    d = with_position(df.withColumnRenamed("pos", "_pos_in") if "pos" in df.columns else df,
                      keys=(group, unit), order=order)
    d = d.withColumnRenamed("pos", "_upos")
    if "_pos_in" in d.columns:
        d = d.withColumnRenamed("_pos_in", "pos")
    counts = d.groupBy(group, unit).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group).orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
                    .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(group)))
                    .drop("_cnt"))
    j = join_small(d, counts, [group, unit])
    gpos = (F.col("_off") + F.col("_upos")).cast("long")
    n = F.col("_n")
    if tail_is_floor:
        n_train = n - F.floor(n * F.lit(share))
    else:
        n_train = F.floor(n * F.lit(1.0 - share))
    return (j.withColumn("_gpos", gpos)
             .withColumn(out, F.col("_gpos") > n_train)
             .drop("_off", "_n", "_upos"))


def mark_tail(df: DataFrame, rows: DataFrame, group: str, order_keys, share: float,
              tail_is_floor: bool = True, out: str = "is_validation") -> DataFrame:
    """Mark the rows of ``df`` that lie in the tail of their ``group``, as :func:`tail_split` would mark ``rows``.

    ``rows`` holds the group, unit and order of the rows that count.  Only this
    narrow table is shuffled; wide rows of ``df`` are compared with the first
    row of the tail, one for each group.
    """
    unit, order = order_keys
    tail = tail_split(rows.select(group, unit, order), group, order_keys, share, tail_is_floor, out)
    at = F.when(F.col(out), F.col("_gpos"))
    first = tail.groupBy(group).agg(F.min_by(unit, at).alias("_unit"), F.min_by(order, at).alias("_order"))
    reached = (F.col(unit) > F.col("_unit")) | ((F.col(unit) == F.col("_unit")) & (F.col(order) >= F.col("_order")))
    return df.join(F.broadcast(first), group).withColumn(out, F.coalesce(reached, F.lit(False))).drop("_unit", "_order")
