"""Benchmark passages in documents, found through spaced seeds.

Texts are cut into overlapping windows of words.  The positions of a window form
four interleaved groups, and each seed ignores two of them, or one in a window
of under ten words.  However two words (or one) of a copied window were
replaced, some seed ignores them, so its hash still equals that of the
benchmark's window.  Windows that meet are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.hashing import xxh64_ranges
from fleetlife.llm.storage import saved
from fleetlife.llm.texts import chunks, word_ranges

WINDOW = 13
SIMILARITY = 0.8
#: Shorter benchmark items say too little to be recognised.
SHORTEST = 5
#: Bits of the filter that documents' windows pass before they are joined; it has this size for any benchmark.
FILTER_BITS = 1 << 26
WEIGHTS = np.random.default_rng(13).integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits with single spaces; a null text is empty."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")


def seed_hashes(words: np.ndarray, length: int) -> list[np.ndarray]:
    """For each seed, a hash of every ``length``-word window of the word hashes.

    Windows shorter than WINDOW stand for whole short items.
    """
    n = max(0, words.size - length + 1)
    groups = [np.zeros(n, np.uint64) for _ in range(4)]
    for i in range(length):
        groups[i % 4] += words[i : i + n] * WEIGHTS[i]
    kept = combinations(range(4), 2 if length >= 10 else 3)
    salt = lambda k: np.uint64(0x9E3779B97F4A7C15) * np.uint64(1 + k + 8 * length)
    with np.errstate(over="ignore"):
        return [(sum(groups[g] for g in seed) + salt(k)) * np.uint64(0xD6E8FEB86659FD93) for k, seed in enumerate(kept)]


def _windows(texts: list[bytes], lengths: list[int], whole: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Seed hashes of the windows of all texts: (hashes, text, first word, word hashes, length).

    With ``whole``, a window shorter than WINDOW must be the whole text.
    """
    data, starts, ends, first, counts = word_ranges(texts)
    words = xxh64_ranges(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), counts)
    for length in lengths:
        at = np.arange(max(0, words.size - length + 1))
        inside = text[at] == text[at + length - 1]
        if whole and length < WINDOW:
            inside &= counts[text[at]] == length
        for hashes in seed_hashes(words, length):
            yield hashes, inside, text, words, length


def _filter_slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(FILTER_BITS - 1)
    return hashes >> np.uint64(20) & mask, hashes >> np.uint64(38) & mask


def _found(table: DataFrame, lengths: list[int], whole: bool, bits=None) -> DataFrame:
    """Rows ``key``, ``at`` (first word), ``hash`` and ``words`` for windows of ``table`` (``key``, ``text``) that pass the filter."""
    schema = f"key {table.schema['key'].dataType.simpleString()}, at long, hash long, words array<int>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = None if bits is None else bits.value
        for batch in batches:
            done = 0
            for chunk in chunks(batch.column(1).cast(pa.binary()), b""):
                for hashes, inside, text, words, length in _windows(chunk, lengths, whole):
                    hit = inside
                    if passing is not None:
                        a, b = _filter_slots(hashes)
                        hit = inside & (passing[a >> np.uint64(6)] >> (a & np.uint64(63)) & np.uint64(1) > 0)
                        some = np.flatnonzero(hit)
                        hit = some[passing[b[some] >> np.uint64(6)] >> (b[some] & np.uint64(63)) & np.uint64(1) > 0]
                    else:
                        hit = np.flatnonzero(hit)
                    if not hit.size:
                        continue
                    begin = np.searchsorted(text, text[hit])
                    shown = (words[hit[:, None] + np.arange(length)] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(text[hit] + done)), pa.array(hit - begin), pa.array(hashes[hit].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(hit.size + 1) * length, pa.int32()), pa.array(shown.ravel()))],
                        names=["key", "at", "hash", "words"])
                done += len(chunk)

    return table.mapInArrow(scan, schema)


def _filter(hashes: DataFrame):
    """A bit table of the hashes, filled by Spark; the driver gets FILTER_BITS / 64 numbers at most."""
    mask = FILTER_BITS - 1
    slot = F.explode(F.array(F.shiftrightunsigned("hash", 20).bitwiseAND(F.lit(mask)), F.shiftrightunsigned("hash", 38).bitwiseAND(F.lit(mask))))
    rows = (hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(table)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    A shared passage is a window of 13 words of which at least ``similarity``
    are equal, in place, or as much of the whole of an item of 5 to 12 words.
    Shorter items are not looked for.  Case, punctuation and white space don't
    count.  Columns: ``key``, ``item``, ``first_word`` and ``last_word`` of the
    overlap in the document, ``windows`` and the best ``similarity``.  Items
    that have a passage in common are all reported.  Null texts have no
    passages; rows without a key or item are left out; other columns are ignored.
    """
    items = benchmark.select(F.col(item).alias("key"), plain_words(F.col(item_text)).alias("text")).where("key is not null")
    sizes = items.select(F.size(F.split(F.trim("text"), " ")).alias("n")).where(F.col("n").between(SHORTEST, WINDOW - 1)).distinct()
    lengths = [*sorted(r.n for r in sizes.collect()), WINDOW]
    owned = saved(_found(items, lengths, True).select("hash", "words", F.col("key").alias("item")).distinct(), "benchmark-windows")
    known = saved(owned.select("hash", "words").distinct(), "benchmark-hashes")
    mine = docs.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("text")).where("key is not null")
    hits = saved(_found(mine, lengths, False, _filter(known)), "window-hits")
    same = F.aggregate(F.zip_with("words", "_words", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    close = (hits.join(known.withColumnRenamed("words", "_words"), "hash").where(F.size("words") == F.size("_words"))
             .withColumn("close", same / F.size("words")).where(F.col("close") >= similarity))
    # A window meets its like by several seeds; its owners are looked up once.
    found = close.groupBy("key", "at", "_words").agg(F.max("close").alias("close"), F.size("_words").alias("length"))
    owners = owned.select(F.col("words").alias("_words"), "item").distinct()
    return found.join(owners, "_words").groupBy("key", "item").agg(
        F.min("at").alias("first_word"), F.max(F.col("at") + F.col("length") - 1).alias("last_word"),
        F.count_distinct("at").alias("windows"), F.max("close").alias("similarity")).withColumnsRenamed({"key": key, "item": item})
