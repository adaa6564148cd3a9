"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  How it looks, how its neighbours look and
what they are taken for tell which.  The forward and backward passes give each
line's probability of being good.  Weighted by length they make up the good
share of the document, and the share that tells good from bad labels best is
scored as a half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.texts import chunks

#: Documents of each label that the model is fitted on, as the hash of their key draws them; of a rarer label, all.
DOCUMENTS_PER_LABEL = 3000
#: Documents with more lines are scored like all others, but not learned from.
LEARNED_LINES = 200
STEPS, RATE, RIDGE = 200, 0.1, 1e-5

#: Kinds of bytes that a line is made of.
KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:!?'\"-()", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "spaces": b" \t\r\x0b\x0c"}
KIND = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(KINDS.values(), 1):
    KIND[np.frombuffer(_bytes, np.uint8)] = _number
#: Measures of one line: the square root of each kind's share, and of marks in a row, of repeated words and of words a byte; length; emptiness.
MEASURES = len(KINDS) + 5


def line_measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all lines (lines x MEASURES), the bytes of each line, and the number of lines of each text."""
    lines = [line for text in texts for line in text.split(b"\n")]
    count = np.fromiter((text.count(b"\n") + 1 for text in texts), np.int64, len(texts))
    data = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    start = np.cumsum(size + 1) - size - 1
    kind = KIND[data]
    shares = [np.add.reduceat(kind == k, start, dtype=np.int64) for k in range(1, len(KINDS) + 1)]
    mark = (kind == 3) | (kind == 4)
    shares.append(np.add.reduceat(np.append(mark[1:] & mark[:-1], False), start, dtype=np.int64))
    words = [line.split() for line in lines]
    said = np.fromiter(map(len, words), np.int64, len(lines))
    different = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    least = np.maximum(size, 1)
    return np.sqrt(np.column_stack([*[s / least for s in shares], 1 - different / np.maximum(said, 1), said / least,
                                    np.minimum(np.log1p(size) / 10, 1), size == 0])), size, count


def features(measures: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The measures of each line and of the lines before and after it, zero at the ends of a text."""
    ends = np.cumsum(count)
    before, after = np.roll(measures, 1, axis=0), np.roll(measures, -1, axis=0)
    before[ends - count], after[ends - 1] = 0, 0
    return np.hstack([np.ones((len(measures), 1)), measures, measures**2, before, after])


@dataclass
class Model:
    """Weights of a line's features for being good, log-potentials from one line's label to the next (bad, good),
    and the log-odds of a good document by its good share: at 0, and what a whole share adds."""

    weights: np.ndarray
    chain: np.ndarray
    share: tuple[float, float] = (0.0, 0.0)


def marginals(good: np.ndarray, chain: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each line's labels (lines x 2), and of each pair of labels of it and the next line (lines x 2 x 2).

    ``good`` is each line's log-odds by its own features.  All texts go forward
    together, longest first, and drop out as they end.
    """
    order = np.argsort(-count, kind="stable")
    first, longest = (np.cumsum(count) - count)[order], int(count.max())
    alive = np.searchsorted(-count[order], -np.arange(longest), "left")
    own = np.exp(np.column_stack([-np.maximum(good, 0), good - np.maximum(good, 0)]))
    move = np.exp(chain - chain.max())
    scaled = lambda x: x / x.sum(axis=-1, keepdims=True)
    forward, backward, pairs = np.empty_like(own), np.full_like(own, 0.5), np.zeros((len(own), 2, 2))
    forward[first] = scaled(own[first])
    for at in range(1, longest):
        line = first[: alive[at]] + at
        forward[line] = scaled(forward[line - 1] @ move * own[line])
    for at in range(longest - 1, 0, -1):
        line = first[: alive[at]] + at
        ahead = own[line] * backward[line]
        backward[line - 1] = scaled(ahead @ move.T)
        joint = forward[line - 1][:, :, None] * move * ahead[:, None, :]
        pairs[line - 1] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return scaled(forward * backward), pairs


def good_shares(x: np.ndarray, size: np.ndarray, count: np.ndarray, model: Model) -> np.ndarray:
    """The share of each text, by bytes, that is expected to be good. An empty line counts as one byte."""
    good = marginals(x @ model.weights, model.chain, count)[0][:, 1]
    size, first = np.maximum(size, 1), np.cumsum(count) - count
    return np.add.reduceat(good * size, first) / np.add.reduceat(size, first)


def _odds_by_share(share: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the good share, by Newton's method."""
    x, theta = np.column_stack([np.ones_like(share), share]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ theta))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x / weight.sum() + RIDGE * np.eye(2)
        theta = theta + np.linalg.solve(bend, x.T @ (weight * (label - p)) / weight.sum() - RIDGE * theta)
    return float(theta[0]), float(theta[1])


def _trained(x: np.ndarray, size: np.ndarray, count: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Model:
    """Climb the weighted likelihood of the label sequences, where every line bears its document's label."""
    line_label, line_weight = np.repeat(label, count), np.repeat(weight, count)
    linked = np.ones(len(x))
    linked[np.cumsum(count) - 1] = 0
    stays = np.zeros((2, 2))
    np.add.at(stays, (line_label, line_label), line_weight * linked)
    theta = np.zeros(x.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        likely, pairs = marginals(x @ theta[:-4], theta[-4:].reshape(2, 2), count)
        slope = np.concatenate([x.T @ (line_weight * (line_label - likely[:, 1])), (stays - np.tensordot(line_weight * linked, pairs, 1)).ravel()])
        slope = slope / line_weight.sum() - RIDGE * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model = Model(theta[:-4], theta[-4:].reshape(2, 2))
    return replace(model, share=_odds_by_share(good_shares(x, size, count, model), label, weight))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = DOCUMENTS_PER_LABEL) -> Model:
    """Learn from about ``per_label`` documents of each ``label`` in ``labels``, 1 for good and 0 for bad.

    Both tables have the column ``key``.  The draw is made among the labels, so
    only drawn texts are read further.  Their lines are measured in Spark; the
    driver gets the measures of at most LEARNED_LINES lines a document.  Rows
    without key, text or label, and labels other than 0 and 1, are not used.
    Without any, every score is a half.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)")
    sizes = dict(labels.groupBy("label").count().collect())
    share = F.coalesce(*[F.when(F.col("label") == k, F.lit(per_label / n)) for k, n in sizes.items()], F.lit(0.0))
    drawn = labels.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).where("text is not null")
    # About twice per_label rows.
    drawn = texts.join(F.broadcast(drawn), "key")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.columns
            rows = [(label.as_py(), *line_measures([text.as_py()])[:2]) for text, label in zip(texts, labels) if text.as_py().count(b"\n") < LEARNED_LINES]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1].ravel() for r in rows], pa.list_(pa.float64())),
                                              pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["label", "measures", "sizes"])

    # In one order, whatever the partitions, so that sums come out the same.
    sample = drawn.select("text", "label").mapInArrow(measure, "label int, measures array<double>, sizes array<long>").toArrow().to_pydict()
    rows = sorted(zip(sample["label"], sample["measures"], sample["sizes"]))
    if not rows:
        return Model(np.zeros(1 + 4 * MEASURES), np.zeros((2, 2)))
    labels = np.array([r[0] for r in rows])
    count = np.array([len(r[2]) for r in rows])
    drawn_of = np.bincount(labels, minlength=2)
    weight = np.array([sizes.get(k, 0) / max(drawn_of[k], 1) for k in (0, 1)])
    x = features(np.concatenate([r[1] for r in rows]).reshape(-1, MEASURES), count)
    return _trained(x, np.concatenate([r[2] for r in rows]), count, labels, weight[labels])


def document_scores(texts: list[bytes], model: Model) -> np.ndarray:
    """The probability that each text is a good document."""
    measures, size, count = line_measures(texts)
    return 1 / (1 + np.exp(-model.share[0] - model.share[1] * good_shares(features(measures, count), size, count, model)))


def with_quality(docs: DataFrame, model: Model, text: str = "text", to: str = "quality_score") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1, as column ``to``.

    Only the text is looked at.  A null text scores like an empty one, which is
    one empty line.  A column named ``to`` is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0), *(document_scores(chunk, shared.value) for chunk in chunks(texts, b""))]))

    return docs.withColumn(to, score(F.col(text).cast("binary")))
