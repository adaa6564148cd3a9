"""Byte-level BPE encoding and decoding with a published rank file.

Each piece that the split pattern finds is encoded on its own.  New pieces are
encoded together: pieces of similar length form the rows of one padded matrix,
and in each round every row merges its leftmost pair of lowest rank.  Rows that
have no pair left leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from fleetlife.llm.texts import chunks


def split_pattern(letters: str, numbers: str, spaces: str) -> str:
    """The tokenizer's split pattern over the given character classes."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
            rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


#: Letters and numbers that Unicode gained after version 16. The tokenizer's tables don't have them; the regex module's do.
NEWER_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f")
NEWER_NUMBERS = r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"

#: The three classes, for texts of Latin-1 characters only.
LATIN_CLASSES = (r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0")

NO_RANK = np.int32(2**31 - 1)
#: Longer pieces are merged with a heap: in a matrix their rounds would cost the square of their length.
MATRIX_BYTES = 256
#: Cells of one matrix: it and its pair ranks stay in the processor's cache.
MATRIX_CELLS = 100_000
#: Memory, about, for the encoded pieces that a Python worker remembers, and what a piece takes besides its text.
CACHED_BYTES, PIECE_BYTES = 32 << 20, 600
#: Ids whose bytes are looked up together.
DECODED_IDS = 100_000


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id they merge into."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        size = 1 << max(4, (4 * len(pairs)).bit_length())
        self.mask = np.uint64(size - 1)
        self.keys = np.full(size, -1, np.int64)
        self.ids = np.full(size, NO_RANK, np.int32)
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        keys, ids = (left << 32) | right, np.fromiter(pairs.values(), np.int32, len(pairs))
        self.probes = 0
        while keys.size:
            slots = self._slots(keys, self.probes)
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            won = self.keys[slots] == keys
            self.ids[slots[won]] = ids[won]
            keys, ids = keys[~won], ids[~won]
            self.probes += 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (((mixed >> np.uint64(32)) + np.uint64(probe)) & self.mask).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs, NO_RANK where two tokens don't merge. A negative id is padding and never merges."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys, 0)
        there = self.keys[slots]
        found = np.where(there == keys, self.ids[slots], NO_RANK)
        open_ = np.nonzero((there != keys) & (there != -1))
        for probe in range(1, self.probes):
            if not open_[0].size:
                break
            slots = self._slots(keys[open_], probe)
            there = self.keys[slots]
            hit = there == keys[open_]
            found[tuple(x[hit] for x in open_)] = self.ids[slots[hit]]
            open_ = tuple(x[~hit & (there != -1)] for x in open_)
        return found


class Slots(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = slot = len(self)
        return slot


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}


class Decoder:
    """The bytes of each token of one vocabulary file."""

    def __init__(self, rank_file: bytes):
        ranks = _ranks(rank_file)
        tokens = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {rank: token for token, rank in ranks.items()}
        self.flat = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.counts = np.fromiter(map(len, tokens.values()), np.int64, len(tokens))
        self.starts = np.cumsum(self.counts) - self.counts

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens one after another, and where each token ends."""
        counts = self.counts[ids]
        parts = [np.empty(0, np.uint8)]
        for k in range(0, ids.size, DECODED_IDS):
            some = counts[k : k + DECODED_IDS]
            ends = np.cumsum(some)
            parts.append(self.flat[np.repeat(self.starts[ids[k : k + DECODED_IDS]] - ends + some, some) + np.arange(ends[-1])])
        return np.concatenate(parts), np.cumsum(counts)


class Encoder:
    """Encodes with the ranks of one vocabulary file."""

    def __init__(self, rank_file: bytes):
        ranks = _ranks(rank_file)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.merges = {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items() for i in range(1, len(t))
                       if t[:i] in ranks and t[i:] in ranks}
        self.pairs = PairTable(self.merges)
        self.split_latin = re.compile(split_pattern(*LATIN_CLASSES))
        self.split = regex.compile(split_pattern(r"\p{L}", r"\p{N}", r"\s"))
        self.split_older = regex.compile(split_pattern(
            rf"[\p{{L}}--[{NEWER_LETTERS}]]", rf"[\p{{N}}--[{NEWER_NUMBERS}]]", r"\s"), regex.V1)
        self.newer = regex.compile(f"[{NEWER_LETTERS}{NEWER_NUMBERS}]")
        self.forget()

    def forget(self) -> None:
        self.slots, self.held = Slots(), 0
        self.flat, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
            return self.split_latin.findall(text)
        except UnicodeEncodeError:
            return (self.split_older if self.newer.search(text) else self.split).findall(text)

    def _matrix(self, rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of similar length until no pair is left in any. The ids of all rows, and how many each has."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = self.single[np.frombuffer(b"".join(rows), np.uint8)]
        out, at = np.full(inside.shape, -1, np.int32), np.arange(len(rows))
        # One column more than there are pairs keeps the neighbours of a merge inside the matrix.
        ids = np.hstack([ids, np.full((len(rows), 1), -1, np.int32)])
        ranks = self.pairs.merged(ids[:, :-1], ids[:, 1:])
        while at.size:
            best = ranks.argmin(axis=1)
            every = np.arange(at.size)
            rank = ranks[every, best]
            if (done := rank == NO_RANK).any():
                out[at[done], : ids.shape[1] - 1] = ids[done, :-1]
                ids, ranks, at, best, rank = (x[~done] for x in (ids, ranks, at, best, rank))
                every = every[: at.size]
                if not at.size:
                    break
            ids[every, best] = rank
            moved = np.arange(ids.shape[1] - 1) > best[:, None]
            ids = np.where(moved, ids[:, 1:], ids[:, :-1])
            ranks = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            before = np.maximum(best - 1, 0)
            last = ranks.shape[1] - 1
            here = np.minimum(best, last)
            sides = self.pairs.merged(ids[[every, every], [before, here]], ids[[every, every], [before + 1, here + 1]])
            ranks[every, before], ranks[every, here] = sides
        return out[out >= 0], (out >= 0).sum(axis=1)

    def _long(self, piece: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The same merges for one long piece, kept in a heap by rank and position."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i: self.merges.get((ids[i], ids[after[i]])) if after[i] < len(ids) else None
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = r, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (new := rank(k)) is not None:
                    heapq.heappush(heap, (new, k, ids[k], ids[after[k]]))
        kept = np.array([x for x in ids if x >= 0], np.int32)
        return kept, np.array([kept.size])

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, numbered from the last known one on."""
        raw = [p.encode() for p in pieces]
        self.held += sum(map(len, raw)) * 5 + len(raw) * PIECE_BYTES
        sizes = -(-np.fromiter(map(len, raw), np.int64, len(raw)) // 4)
        order = np.argsort(sizes, kind="stable")
        flat, counts = [], []
        for bucket in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            size = int(sizes[bucket[0]])
            step = max(1, MATRIX_CELLS // (4 * size)) if 4 * size <= MATRIX_BYTES else 1
            for k in range(0, len(bucket), step):
                rows = [raw[i] for i in bucket[k : k + step]]
                ids, n = self._matrix(rows) if 4 * size <= MATRIX_BYTES else self._long(rows[0])
                flat.append(ids)
                counts.append(n)
        ends = np.cumsum(count := np.concatenate(counts))
        starts, by_piece = np.empty(len(raw), np.int64), np.empty(len(raw), np.int64)
        starts[order], by_piece[order] = self.flat.size + ends - count, count
        self.starts, self.counts = np.concatenate([self.starts, starts]), np.concatenate([self.counts, by_piece])
        self.flat = np.concatenate([self.flat, *flat])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        split = [self.pieces(t) for t in texts]
        if self.held > CACHED_BYTES:
            self.forget()
        known = len(self.slots)
        slots = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.slots) > known:
            self._learn(list(islice(reversed(self.slots), len(self.slots) - known))[::-1])
        counts = self.counts[slots]
        ends = np.cumsum(counts)
        ids = self.flat[np.repeat(self.starts[slots] - ends + counts, counts) + np.arange(ends[-1] if ends.size else 0)]
        piece_ends = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])]
        return ids, np.diff(piece_ends)


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def _decoder(rank_file: bytes) -> Decoder:
    return Decoder(rank_file)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes; its size is that of the vocabulary."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _same_texts(texts: list[str], ids: np.ndarray, counts: np.ndarray, decoder: Decoder) -> list[bool]:
    """Whether the ids of each text decode to the very same text."""
    flat, ends = decoder.decode(ids)
    ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [flat[a:b].tobytes() == text.encode() for text, a, b in zip(texts, ends, ends[1:])]


def with_token_ids(docs: DataFrame, text: str = "text", to: str = "token_ids", rank_path: str | None = None, round_trip: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text as array column ``to``.

    With ``round_trip``, a boolean column of that name tells whether the ids
    decode to the very same text.  A null or empty text has no ids.  Columns with
    these names are replaced; all others pass through, and an empty table stays
    empty.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path or default_ranks()))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(ranks.value), _decoder(ranks.value) if round_trip else None
        for texts in batches:
            parts, same = [(np.empty(0, np.int32), np.zeros(1, np.int64))], []
            for chunk in chunks(texts):
                parts.append(encoder.encode(chunk))
                if round_trip:
                    same += _same_texts(chunk, *parts[-1], decoder)
            ids, counts = map(np.concatenate, zip(*parts))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "same"]) if round_trip else lists

    if not round_trip:
        return docs.withColumn(to, F.arrow_udf(encode, ArrayType(IntegerType())).asNondeterministic()(F.col(text)))
    both = F.arrow_udf(encode, "ids array<int>, same boolean").asNondeterministic()(F.col(text))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in (to, round_trip)]
    return docs.select(F.struct(*docs.columns).alias("row"), both.alias("made")).select(*kept, F.col("made.ids").alias(to), F.col("made.same").alias(round_trip))


def decoded(docs: DataFrame, ids: str = "token_ids", rank_path: str | None = None) -> Column:
    """The bytes that the token ids of column ``ids`` stand for; null ids give null."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path or default_ranks()))

    @F.arrow_udf(BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(ranks.value)
        for rows in batches:
            flat, ends = decoder.decode(rows.flatten().to_numpy())
            counts = np.nan_to_num(pc.list_value_length(rows).to_numpy(zero_copy_only=False)).astype(np.int64)
            offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
            out = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            yield pc.if_else(rows.is_valid(), out, None) if rows.null_count else out

    return decode(F.col(ids))
