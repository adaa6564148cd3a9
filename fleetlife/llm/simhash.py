"""Near duplicates by SimHash fingerprints.

Two fingerprints that differ in few bits must nearly agree in at least one group
of bits.  Groups are formed from bits that vary together, and each group gets
its own number of bits in which it may differ, chosen by dynamic programming so
that the expected work is least.  Fingerprints that agree in a group up to that
number meet in a bucket; there the full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleetlife.llm.components import component_roots
from fleetlife.llm.hashing import xxh64_ranges
from fleetlife.llm.storage import saved
from fleetlife.llm.texts import chunks, word_ranges

BITS = 64
#: Fingerprints of a bucket that meet in one task; larger buckets are compared in blocks of this size.
BLOCK = 1 << 16
#: Expected cost of sending one bucket key, in checked pairs of fingerprints.
KEY_COST = 20.0


def fingerprints(texts: list[bytes], width: int) -> np.ndarray:
    """The SimHash of each UTF-8 text: a bit is set if over half the hashes of the ``width``-word shingles have it."""
    data, starts, ends, first, words = word_ranges([t.lower() for t in texts])
    at = np.arange(ends.size)
    reach = np.minimum(at + width - 1, np.repeat(first + words - 1, words))
    full = reach - at == width - 1
    full[first] = True  # a shorter text is one shingle
    counts = np.add.reduceat(full.astype(np.int64), first)
    hashes = xxh64_ranges(data, starts[full], ends[reach[full]])
    found = np.packbits(2 * bit_counts(hashes, counts) > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()
    found[ends[first] == starts[first]] = 0
    return found


def bit_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, how many have each bit.

    Eight counters share a word; a piece of at most 255 hashes fills none of them over.
    """
    pieces = -(-counts // 255)
    begins = np.cumsum(counts) - counts
    row = np.cumsum(pieces) - pieces
    cuts = np.repeat(begins - 255 * row, pieces) + 255 * np.arange(pieces.sum())
    summed = np.empty((cuts.size, 8, 8), np.uint8)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        summed[:, :, bit] = np.add.reduceat(lanes, cuts).astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.add.reduceat(summed.reshape(-1, BITS), row, axis=0, dtype=np.int64)


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint", width: int = 4) -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a signed 64-bit column; a null text or one without words has 0."""

    @F.arrow_udf(LongType())
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprints(chunk, width) for chunk in chunks(texts.cast(pa.binary()), b"")]
            yield pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))

    return docs.withColumn(to, hashed(F.col(text)))


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, at least one, and for each two bits how many have both set (64 x 64, summed by Spark)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        i, j = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j].astype(np.int64))], names=["i", "j", "n"])

    rows = fingerprints.select("fingerprint").mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS, BITS))
    for i, j, n in rows:
        both[i, j] = both[j, i] = n
    return max(fingerprints.count(), 1), both


def bit_groups(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits out to groups of nearly equal size, each bit to the open group that it varies with most."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        group = [min(left, key=lambda b: (abs(share[b] - 0.5), b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        out.append(sorted(group))
    return out


def expected_costs(n: int, both: np.ndarray, group: list[int], most: int) -> list[float]:
    """Expected cost of letting a group differ in up to 0, 1, ... ``most`` bits, from how often single bits differ."""
    share = np.diag(both)[group] / n
    differ = 2 * share * (1 - share)
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for p in differ:
        exactly[1:] = exactly[1:] * (1 - p) + exactly[:-1] * p
        exactly[0] *= 1 - p
    # A pair that differs in k bits meets once for each choice of the masked bits that holds those k.
    return [n * comb(len(group), t) * KEY_COST
            + n * n / 2 * sum(exactly[k] * comb(len(group) - k, t - k) for k in range(t + 1)) for t in range(most + 1)]


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest threshold for each group, -1 meaning that it is not searched, with the given sum."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, len(own)):
                new = cost + (own[t] if t >= 0 else 0.0)
                if used + t not in step or new < step[used + t][0]:
                    step[used + t] = (new, [*chosen, t])
        best = step
    return best.get(total, (float("inf"), []))


def bucket_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """The bits that each bucket key keeps.

    With m groups and thresholds that sum to distance - m + 1, two fingerprints
    within ``distance`` are within the threshold of at least one group; were all
    exceeded, they would differ in more than ``distance`` bits.
    """
    plans = []
    for m in range(1, min(distance + 3, BITS) + 1):
        groups = bit_groups(n, both, m)
        cost, chosen = thresholds([expected_costs(n, both, g, min(3, distance, len(g))) for g in groups], distance - m + 1)
        plans.append((cost, m, groups, chosen))
    _, _, groups, chosen = min(plans)
    return [sum(1 << b for b in group if b not in masked)
            for group, t in zip(groups, chosen) if t >= 0 for masked in combinations(group, t)]


def spanning_links(prints: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that join all members of a bucket which chains of near fingerprints connect, at most one for each member."""
    rest, a, b = np.arange(prints.size), [], []
    while rest.size > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and rest.size:
            near = np.bitwise_count(prints[rest] ^ prints[queue.pop()]) <= distance
            found = rest[near]
            if found.size:
                rest = rest[~near]
                queue.extend(found)
                a.append(np.full(found.size, nodes[first]))
                b.append(nodes[found])
    return a, b


def near_links(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of a saved table of distinct fingerprints."""
    masks = bucket_masks(*bit_statistics(prints), distance)
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(signed(m)).cast("long")).alias("bucket"))
                      for i, m in enumerate(masks)])
    keyed = prints.select("fingerprint", "node", F.inline(slots))
    large = saved(keyed.groupBy("slot", "bucket").count().where(F.col("count") > block)
                  .select("slot", "bucket", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "large-buckets")
    # Every two blocks of a large bucket meet in some task; all other buckets are one block.
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    met = (keyed.join(large, ["slot", "bucket"], "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
           .groupBy("slot", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
           .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members")).where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat = members.flatten()
            found, nodes = flat.field(0).to_numpy().view(np.uint64), flat.field(1).to_numpy()
            ends = np.cumsum(pc.list_value_length(members).to_numpy())
            a, b = [], []
            for start, end in zip([0, *ends[:-1]], ends):
                x, y = spanning_links(found[start:end], nodes[start:end], distance)
                a += x
                b += y
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return met.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (signed) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest key in reach, the document's own
    included.  A null text or one without words has fingerprint 0.  Keys are
    integers; a row without one gets the component of its fingerprint's other
    rows, if there are any.  Columns other than ``key`` and ``text`` are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    rows = saved(with_fingerprint(rows, "_text", "fingerprint", width).select("_key", "fingerprint"), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("_key").alias("node")), "distinct-fingerprints")
    roots = component_roots(near_links(prints.where("node is not null"), distance))
    named = saved(prints.join(roots, "node", "left")
                  .select("fingerprint", F.coalesce("root", "node").alias("component_id")), "fingerprint-components")
    return rows.join(named, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")
