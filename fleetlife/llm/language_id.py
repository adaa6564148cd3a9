"""Languages of documents as a mixture.

Every word is taken to be written in one language.  Letter trigrams give its
likelihood under each learned language, and expectation-maximisation finds the
proportions in which a document mixes them.  A language joins a document's set
only while it raises the likelihood by more than a penalty that grows with the
number of words, so a few odd words don't make a document multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from fleetlife.llm.texts import chunks, word_ranges

UNKNOWN = "und"
SLOTS = 1 << 16
#: Documents of each language that the model is fitted on, as the hash of their key draws them; of a rarer language, all.
DOCUMENTS_PER_LANGUAGE = 1500
ROUNDS = 8
#: Log-likelihood, in units of the logarithm of the number of words, that one more language must gain.
PENALTY = 4.0

RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                     StructField("languages", ArrayType(StringType()))])


def letters(text: Column) -> Column:
    """The lower-case words of a text; empty if it has no letter."""
    return F.when(text.rlike(r"\p{L}"), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")).otherwise("")


def trigrams(data: np.ndarray) -> np.ndarray:
    """For each byte but the outer two, the slot of the trigram around it; all separators count as one."""
    d = np.where(data == 10, 32, data).astype(np.uint32)
    return ((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class Model:
    """Log-likelihood of each trigram slot under each language (slots x languages)."""

    languages: list[str]
    grams: np.ndarray


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """Learn trigram frequencies from about ``per_language`` labelled documents of each language.

    Spark counts; the driver gets one number for each language and trigram slot.
    Rows without key, text or language are not used.
    """
    labelled = docs.where(F.col(key).isNotNull() & F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("_lang")).agg(F.count("*").alias("_n"))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) * F.col("_n") < F.lit(per_language << 30)
    # One row for each language.
    texts = (labelled.join(F.broadcast(sizes), labelled[lang] == sizes["_lang"]).where(draw)
             .select(F.col("_lang").alias("lang"), letters(F.col(text)).alias("text")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            done = 0
            for chunk in chunks(batch.column(1).cast(pa.binary()), b""):
                for name in set(langs[done : done + len(chunk)]):
                    data = word_ranges([t for t, l in zip(chunk, langs[done:]) if l == name])[0]
                    found = trigrams(data)[data[1:-1] > 32]
                    totals[name] = totals.get(name, 0) + np.bincount(found, minlength=SLOTS)
                done += len(chunk)
        for name, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * slots.size, pa.string()), pa.array(slots), pa.array(total[slots])],
                                             names=["lang", "slot", "n"])

    counts = texts.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    grams = np.full((SLOTS, len(languages)), 0.5)
    column = {name: i for i, name in enumerate(languages)}
    grams[counts["slot"].to_numpy(), [column[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32))


def _mixture(likely: np.ndarray, first: np.ndarray, words: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the languages that ``share`` admits in each text, and the log-likelihood there."""
    for _ in range(ROUNDS):
        joint = likely * np.repeat(share, words, axis=0)
        total = joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint / total, first, axis=0) / words[:, None]
    return share, np.add.reduceat(np.log((likely * np.repeat(share, words, axis=0)).sum(axis=1) + 1e-300), first)


def proportions(texts: list[bytes], model: Model) -> np.ndarray:
    """The share of each language in each text of lower-case words, zero for those outside its set."""
    data, starts, ends, first, words = word_ranges(texts)
    if not model.languages:
        return np.zeros((len(texts), 0))
    letter = data[1:-1] > 32
    scores = np.where(letter[:, None], model.grams[trigrams(data)], 0)
    scores = np.vstack([scores, np.zeros((1, scores.shape[1]), scores.dtype)])
    by_word = np.add.reduceat(scores, starts - 1, axis=0)
    # Only ratios between languages matter; the floor keeps every language possible.
    likely = np.exp(np.maximum(by_word - by_word.max(axis=1, keepdims=True), -30)).astype(np.float64)
    count = len(model.languages)
    every, _ = _mixture(likely, first, words, np.full((len(texts), count), 1 / count))
    rank = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    best, fit_ = np.zeros_like(every), np.full(len(texts), -np.inf)
    for size in range(1, count + 1):
        inside = (rank < size) / size
        share, found = (inside, np.add.reduceat(np.log((likely * np.repeat(inside, words, axis=0)).sum(axis=1)), first)) \
            if size == 1 else _mixture(likely, first, words, inside)
        found = found - PENALTY * size * np.log(words + 1)
        better = found > fit_
        if not better.any():
            break
        best[better], fit_[better] = share[better], found[better]
    best[starts[first] == ends[first]] = 0
    return best


def with_language(docs: DataFrame, model: Model, text: str = "text", to: str = "language") -> DataFrame:
    """``docs`` with a struct column ``to``: ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` is the language with the largest share of the words, ``score``
    that share, ``languages`` the document's set by falling share.  A text that
    is null or has no letter is ``und`` with score 0.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            rows = []
            for chunk in chunks(texts.cast(pa.binary()), b""):
                for share in proportions(chunk, model).tolist():
                    chosen = sorted((-s, name) for s, name in zip(share, model.languages) if s > 0)
                    rows.append({"lang_pred": chosen[0][1], "score": min(1.0, -chosen[0][0]), "languages": [n for _, n in chosen]}
                                if chosen else {"lang_pred": UNKNOWN, "score": 0.0, "languages": []})
            yield pa.array(rows, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string()))]))

    return docs.withColumn(to, predict(letters(F.coalesce(F.col(text), F.lit("")))))
