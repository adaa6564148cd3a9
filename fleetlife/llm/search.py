"""Ranked lexical search over bit-sliced Bloom signatures.

Each document gets a Bloom filter of its terms, and of the terms that it repeats
often enough.  The filters of documents of similar size lie side by side, one
slice for each bit, so a few ANDs tell for all of them at once who may hold a
term.  Filters never miss a term, so the weighted sum of what they show is an
upper bound of the score.  The documents with the highest bounds are scored
first; after that only those are that could still beat them.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.storage import saved

#: Digits, letters and all that isn't ASCII make up terms; A-Z are lower-cased, the rest separates.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A filter also tells whether a document holds a term so many times at least.
LEVELS = (1, 2, 3, 4, 5, 7, 9, 12, 16, 22, 30, 42, 60)
#: Bits of a filter for each entry, at least, and how many of them an entry sets.
BITS, PROBES = 24, 16
#: Bits of the smallest filter. In smaller ones the bits of one entry would often coincide.
SMALLEST = 512
#: Terms of the documents that a task indexes together, and bits of the slices that lie side by side.
SHARD_TERMS, SHARD_BITS = 2_000_000, 1 << 24
#: Bytes of a text that are split at once.
RUN = 1 << 22
#: Characters of queries that one pass over the index answers.
QUERY_CHARS = 500_000
#: Pairs of document and query that are sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 500_000

INDEX = "doc_ids array<long>, lengths array<long>, width long, slices binary, terms array<binary>, holders array<long>"


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + RUN)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def bits(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits (entries x PROBES) that terms set in filters of ``width`` bits when they reach a level."""
    start = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    start ^= start >> np.uint64(32)
    start, step = start * np.uint64(0xC2B2AE3D27D4EB4F), start * np.uint64(0x165667B19E3779F9)
    # The upper bits depend on all of both numbers, so two terms rarely share all their bits in a small filter.
    return ((start[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) >> np.uint64(65 - width.bit_length())).astype(np.int64)


class Numbers(dict):
    """Numbers terms in the order in which they are first asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _signatures(doc_ids: list[int], found: list[np.ndarray], numbers: Numbers) -> Iterator[dict]:
    """Index rows of some documents, one for each size of filter; the first also counts who holds each term."""
    lengths = np.array([f.size for f in found])
    pairs, times = np.unique(np.repeat(np.arange(len(found)), lengths) * len(numbers) + np.concatenate(found), return_counts=True)
    doc, term = np.divmod(pairs, len(numbers))
    held = {"terms": list(numbers), "holders": np.bincount(term).tolist()}
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    entries = np.bincount(doc, np.searchsorted(LEVELS, times, "right"))
    widths = 1 << np.ceil(np.log2(np.maximum(entries * BITS, SMALLEST))).astype(np.int64)
    for width in np.unique(widths).tolist():
        alike = np.flatnonzero(widths == width)
        for some in np.split(alike, range(step := max(8, SHARD_BITS // width), alike.size, step)):
            column = np.full(len(found), -1)
            column[some] = np.arange(some.size)
            filters = np.zeros((width, some.size), bool)
            inside = column[doc] >= 0
            for level in LEVELS:
                take = inside & (times >= level)
                filters[bits(hashes[term[take]], level, width), column[doc[take]][:, None]] = True
            yield {"doc_ids": [doc_ids[i] for i in some], "lengths": lengths[some].tolist(), "width": width,
                   "slices": np.packbits(filters, axis=1).tobytes()} | held
            held = {"terms": None, "holders": None}


def _index_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    doc_ids, found, numbers, size = [], [], Numbers(), 0
    for doc_id, text in chain.from_iterable(zip(*b.columns) for b in batches):
        parts = [np.fromiter(map(numbers.__getitem__, run), np.int32, len(run)) for run in terms(text.as_py())]
        if not (count := sum(p.size for p in parts)):
            continue
        doc_ids.append(doc_id.as_py())
        found.append(np.concatenate(parts))
        size += count
        if size >= SHARD_TERMS:
            yield from (pa.RecordBatch.from_pylist([row], schema) for row in _signatures(doc_ids, found, numbers))
            doc_ids, found, numbers, size = [], [], Numbers(), 0
    if found:
        yield from (pa.RecordBatch.from_pylist([row], schema) for row in _signatures(doc_ids, found, numbers))


def signature_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The bit-sliced signatures of all ``docs`` with a term, and how many documents hold each term. Save it to ask it often."""
    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_ids", longs), ("lengths", longs), ("width", pa.int64()), ("slices", pa.binary()), ("terms", pa.list_(pa.binary())), ("holders", longs)])
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("binary"))
    return texts.mapInArrow(partial(_index_batches, schema=schema), INDEX)


@dataclass
class Queries:
    """Queries that are answered together: each has the numbers of its terms and their weights."""

    terms: list[bytes]
    wanted: list[tuple[np.ndarray, np.ndarray]]
    documents: int
    length: int

    def norm(self, length):
        """What a document's length adds to the divisor, in hundredths."""
        return 50 + 50 * length * self.documents // self.length

    def score(self, times: list[int], length: int, query: int) -> int:
        """The exact score of a document in which the query's terms occur so many times."""
        norm = 20 * self.norm(length)
        return sum(w * (1_000_000_000 * n // (1000 * n + norm)) for n, w in zip(times, self.wanted[query][1].tolist()) if n)

    def bounds(self, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """Upper bounds of the scores (queries x documents) of documents whose filters lie side by side."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.terms), np.uint64, len(self.terms))
        filters = np.frombuffer(slices, np.uint8).reshape(width, -1)
        norm, before, seen = 20 * self.norm(lengths), 0, np.uint8(255)
        total = np.zeros((len(self.wanted), lengths.size))
        for level, following in zip(LEVELS, (*LEVELS[1:], None)):
            # Between two levels a term counts as if it occurred as often as it can there.
            worth = 1_000_000_000 * (following - 1) // (1000 * (following - 1) + norm) if following else np.full(lengths.size, 1_000_000)
            at = bits(hashes, level, width)
            for probe in range(PROBES):
                seen = seen & filters[at[:, probe]]
            found = seen.any(axis=1)
            row = np.cumsum(found) - 1
            there = np.unpackbits(seen[found], axis=1, count=lengths.size).astype(np.float64)
            for query, (numbers, weights) in enumerate(self.wanted):
                if (some := found[numbers]).any():
                    total[query] += weights[some] @ there[row[numbers[some]]] * (worth - before)
            before = worth
        return total.astype(np.int64)


def _bounded(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and bounds of the documents of each index row."""
    for batch in batches:
        for doc_ids, lengths, width, slices in zip(*batch.columns):
            yield doc_ids.values.to_numpy(), queries.bounds(lengths.values.to_numpy(), width.as_py(), slices.as_py())


def _highest(batches: Iterator[pa.RecordBatch], queries: Queries, top: int) -> Iterator[pa.RecordBatch]:
    """For each query the ``top`` documents of the task with the highest bounds."""
    best = np.zeros((len(queries.wanted), 0), np.int64)
    ids = best
    for doc_ids, bounds in _bounded(batches, queries):
        best, ids = np.hstack([best, bounds]), np.hstack([ids, np.broadcast_to(doc_ids, bounds.shape)])
        if best.shape[1] > top:
            kept = np.argpartition(-best, top - 1, axis=1)[:, :top]
            best, ids = np.take_along_axis(best, kept, 1), np.take_along_axis(ids, kept, 1)
    query, at = np.nonzero(best)
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[query, at]), pa.array(best[query, at])], names=["query", "doc_id", "bound"])


def _possible(batches: Iterator[pa.RecordBatch], queries: Queries, beaten: np.ndarray, last: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that aren't provably behind the document ``last``, which scores ``beaten``, and for which queries."""
    for doc_ids, bounds in _bounded(batches, queries):
        possible = (bounds > beaten[:, None]) | ((bounds == beaten[:, None]) & (doc_ids <= last[:, None]))
        doc, query = np.nonzero(possible.T)
        which, first = np.unique(doc, return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids[which]), pa.ListArray.from_arrays(np.append(first, doc.size).astype(np.int32), pa.array(query))],
                                         names=["doc_id", "queries"])


def _rescored(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """The exact scores of documents for the queries that they are candidates of."""
    for batch in batches:
        rows = []
        for doc_id, text, wanted in zip(*batch.columns):
            times, length = Counter(), 0
            for run in terms(text.as_py()):
                times.update(run)
                length += len(run)
            for query in wanted.as_py():
                held = [times[queries.terms[t]] for t in queries.wanted[query][0].tolist()]
                rows.append((query, doc_id.as_py(), queries.score(held, length, query) if length else 0))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], names=["query", "doc_id", "score"])


def _ranked(scores: DataFrame, by: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return scores.where(F.col(by) > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _scored(texts: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores of all ``candidates``, which have an id and the queries it may answer."""
    candidates = saved(candidates, "search-candidates")
    pairs = candidates.agg(F.sum(F.size("queries") + 1)).first()[0] or 0
    found = texts.join(F.broadcast(candidates) if pairs <= BROADCAST_PAIRS else candidates, "doc_id")
    return found.select("doc_id", "text", "queries").mapInArrow(partial(_rescored, queries=queries), "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text", index: DataFrame | None = None) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has whole numbers as ``key``; ``items`` has ``item_id`` and
    ``text``, and texts with one ``item_id`` are one query.  The score rewards
    rare terms of the query and repeats of them, and discounts long documents;
    equal scores go by ascending key.  Only scores above 0 are returned.  Null
    and empty texts hold no term and are never found, rows with a repeated key
    are ranked each on its own, and rows without a key are not ranked.  A saved
    ``signature_index`` of the very same documents can be passed.

    Queries are answered in blocks of about QUERY_CHARS characters, with one
    pass over the index for each block.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).where("doc_id is not null and text is not null")
    index = saved(signature_index(texts), "signatures") if index is None else index
    documents, length = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    asked = saved(items.where("text is not null").select("item_id", "text"), "search-items")
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    result = asked.where("false").selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score")
    for block in range(blocks if documents else 0):
        wanted = defaultdict(set)
        for item_id, said in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            wanted[item_id].update(*terms(said.encode()))
        numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
        if not numbers:
            continue
        held = dict.fromkeys(numbers, 0) | dict(
            index.where("terms is not null").select(F.inline(F.arrays_zip("terms", "holders")))
            .join(F.broadcast(spark.createDataFrame([(t,) for t in numbers], "terms binary")), "terms")
            .groupBy("terms").agg(F.sum("holders")).toLocalIterator())
        held = {bytes(t): n for t, n in held.items()}
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
        queries = Queries(list(numbers), [(np.array([numbers[t] for t in own], np.int64), np.array([weight[t] for t in own], np.int64))
                                          for own in map(sorted, wanted.values())], documents, length)
        slices = index.select("doc_ids", "lengths", "width", "slices")
        first = _ranked(slices.mapInArrow(partial(_highest, queries=queries, top=top), "query long, doc_id long, bound long"), "bound", top)
        scores = _scored(texts, first.groupBy("doc_id").agg(F.collect_list("query").alias("queries")), queries)
        beaten, last = np.zeros(len(wanted), np.int64), np.full(len(wanted), -1)
        for query, score, doc_id in _ranked(scores, "score", top).where(F.col("rank") == top).select("query", "score", "doc_id").collect():
            beaten[query], last[query] = score, doc_id
        possible = slices.mapInArrow(partial(_possible, queries=queries, beaten=beaten, last=last), "doc_id long, queries array<long>")
        names = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(wanted)], asked.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        best = saved(_ranked(_scored(texts, possible.where(F.size("queries") > 0), queries), "score", top), "search-results")
        result = result.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result
