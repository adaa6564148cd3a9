"""Judging captures by the URL lists that were in force when they were fetched.

Dated additions and removals become intervals in which an entry is valid.  An
entry is a domain, which covers its subdomains, or a domain with the beginning
of a path.  Captures meet entries through equal keys (every parent domain and
every path prefix) and equal months, so neither a long history nor a busy host
makes a capture look at entries of another time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.storage import saved

_PARTS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)(?::[0-9]*)?(/[^?#]*)?"


def _normalised(entry: Column) -> Column:
    """An entry with its domain in lower case and no slash at the end. Paths keep their case."""
    domain = F.regexp_extract(entry, "^[^/]*", 0)
    return F.regexp_replace(F.concat(F.lower(domain), F.substr(entry, F.length(domain) + 1)), "/+$", "")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``category``, ``valid_from``, ``valid_to`` from rows ``list``, ``entry``, ``category``, ``action``, ``changed_at``.

    ``action`` is add or remove.  An entry is valid from an addition up to its
    next change in that list, without end if there is none (``valid_to`` null).
    Of changes at the same moment a removal counts last.  Domains that differ in
    case only are one entry.
    """
    order = Window.partitionBy("list", "entry").orderBy("changed_at", "action", "category")
    return (changes.where("entry is not null and changed_at is not null").withColumn("entry", _normalised(F.col("entry")))
            .withColumn("valid_to", F.lead("changed_at").over(order))
            .where("action = 'add' and (valid_to is null or valid_to > changed_at)")
            .select("list", "entry", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_keys(url: Column, depth: int) -> Column:
    """The domain, its parents, and the domain with up to ``depth`` leading path segments. Domains are in lower case."""
    host = F.split(F.lower(F.regexp_extract(url, _PARTS, 1)), r"\.")
    domain = F.array_join(host, ".")
    parents = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    path = F.filter(F.split(F.regexp_extract(url, _PARTS, 2), "/"), lambda s: s != "")
    levels = F.least(F.size(path), F.lit(depth))
    deeper = F.when(levels > 0, F.transform(F.sequence(F.lit(1), F.greatest(levels, F.lit(1))),
                                            lambda i: F.concat_ws("/", domain, F.array_join(F.slice(path, F.lit(1), i), "/"))))
    return F.array_distinct(F.concat(parents, F.coalesce(deeper, F.array().cast("array<string>"))))


def _month(time: Column) -> Column:
    return (F.year(time) * 12 + F.month(time)).cast("int")


def judged_captures(captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """One row per capture: ``key``, ``url``, ``fetched_at``, ``blocked``, and the most specific valid entry with its list and category.

    A capture without a readable address or time matches nothing and isn't
    blocked.  Of entries of one length the first list by name counts.  A
    category ``allow`` lifts what shorter entries block.
    """
    entries = saved(validity_intervals(changes), "url-list-intervals")
    # Stored with a number for each row, since captures can repeat.
    rows = saved(captures.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(fetched).cast("timestamp").alias("_at"))
                 .withColumn("_row", F.monotonically_increasing_id()), "captures")
    # Two numbers that lose nothing: no entry is deeper, and no capture later.
    depth = entries.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    latest = rows.agg(F.max("_at")).first()[0]
    until = F.least(F.coalesce("valid_to", F.lit(latest).cast("timestamp")), F.lit(latest).cast("timestamp"))
    monthly = saved(entries.where(F.col("valid_from") <= until)
                    .withColumn("_month", F.explode(F.sequence(_month(F.col("valid_from")), _month(until)))), "url-list-months")
    keyed = rows.withColumn("entry", F.explode_outer(url_keys(F.coalesce("_url", F.lit("")), depth))).withColumn("_month", _month(F.col("_at")))
    valid = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    other = monthly.withColumnsRenamed({"entry": "_entry", "_month": "_in"})
    met = keyed.join(other, (keyed["entry"] == other["_entry"]) & (keyed["_month"] == other["_in"]) & valid, "left")
    found = F.when(F.col("_entry").isNotNull(), F.struct(
        (-F.length("_entry")).alias("rank"), F.col("list"), F.col("_entry").alias("entry"), F.col("category"), F.col("valid_from")))
    return (met.groupBy("_row", "_key", "_url", "_at").agg(F.min(found).alias("_m"))
            .select(F.col("_key").alias(key), F.col("_url").alias("url"), F.col("_at").alias("fetched_at"),
                    F.coalesce(F.col("_m.category") != "allow", F.col("_m").isNotNull()).alias("blocked"), "_m.list", "_m.entry", "_m.category", "_m.valid_from"))
