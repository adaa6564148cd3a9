"""Softmax heads on embedding tables, trained by mini-batch SGD with momentum.

Rows are dealt out to shards by their content, more of them the more rows there
are; a table of one shard is trained on batch after batch.  Each epoch is one
Spark job: every task runs SGD over its shard, in an order drawn anew for
the epoch, starting from the current weights, and the driver averages the
returned weights by row count (parameter averaging).  Shards and order depend on
the rows and settings alone, so every cluster fits the same head.  A task holds
one Arrow batch at a time, and only the weights (classes x features) travel to
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .images import argmax, linear_head_logits, softmax

#: Rows of a stream of SGD, about. Like the batch size this is a setting of the model, not of the cluster.
SHARD_ROWS = 100_000


class Figures(NamedTuple):
    """How a head did: rows, their mean cross-entropy and the share of them that it got right."""

    n: int
    loss: float | None
    accuracy: float


class Epoch(NamedTuple):
    train: Figures                 # taken batch by batch, before each update
    val: Figures | None            # taken after the epoch


@dataclass
class Head:
    weights: np.ndarray            # (n_features, n_classes)
    bias: np.ndarray               # (n_classes,)
    history: list[Epoch] = field(default_factory=list)
    kept: int | None = None        # the epoch that the weights are from


def dealt_out(rows: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``x`` and ``y`` of ``rows`` in partitions of about ``shard_rows`` rows, kept for the epochs that follow."""
    shards = max(1, round(rows.count() / shard_rows))
    data = rows.select(F.col("x").cast("array<double>").alias("x"), F.col("y").cast("long").alias("y"))
    return data.withColumn("_row", F.xxhash64("x", "y")).repartition(shards, "_row").persist()


def _mini_batches(batches, size: int):
    """Feature matrices and labels of ``size`` rows; the last one may be shorter."""
    x, y = None, None
    for pdf in batches:
        if len(pdf):
            new_x, new_y = np.vstack(pdf["x"]), pdf["y"].to_numpy()
            x, y = (new_x, new_y) if x is None else (np.vstack([x, new_x]), np.concatenate([y, new_y]))
            full = len(y) - len(y) % size
            for i in range(0, full, size):
                yield x[i:i + size], y[i:i + size]
            x, y = x[full:], y[full:]
    if y is not None and len(y):
        yield x, y


def _sgd_task(weights, bias, lr, momentum, batch_size):
    def run(batches):
        w, b = weights.copy(), bias.copy()
        vw, vb = np.zeros_like(w), np.zeros_like(b)
        loss, right, seen = 0.0, 0, 0
        for x, y in _mini_batches(batches, batch_size):
            at = np.arange(len(y))
            z = x @ w + b
            z -= z.max(axis=1, keepdims=True)
            p = np.exp(z)
            p /= p.sum(axis=1, keepdims=True)
            loss += float(-np.log(np.maximum(p[at, y], 1e-15)).sum())
            right += int((p.argmax(axis=1) == y).sum())
            p[at, y] -= 1.0
            vw = momentum * vw + x.T @ p / len(y)
            vb = momentum * vb + p.mean(axis=0)
            w -= lr * vw
            b -= lr * vb
            seen += len(y)
        if seen:
            yield pd.DataFrame({"w": [w.reshape(-1).tolist()], "b": [b.tolist()], "n": [seen], "loss": [loss], "right": [right]})
    return run


TASK_OUT = T.StructType([T.StructField("w", T.ArrayType(T.DoubleType())),
                         T.StructField("b", T.ArrayType(T.DoubleType())),
                         T.StructField("n", T.LongType()), T.StructField("loss", T.DoubleType()),
                         T.StructField("right", T.LongType())])


def head_figures(rows: DataFrame, head: Head, x: str = "x", y: str = "y") -> Figures:
    """How ``head`` does on ``rows``. Losses are added as decimals, so that the order of rows doesn't matter."""
    probs = softmax(linear_head_logits(F.col(x), head.weights.tolist(), head.bias.tolist()))
    scored = rows.select(probs.alias("p"), F.col(y).cast("int").alias("y"))
    loss = -F.log(F.greatest(F.get("p", F.col("y")), F.lit(1e-15)))
    n, total, right = scored.agg(F.count("*"), F.sum(loss.cast("decimal(28,18)")), F.count_if(argmax(F.col("p")) == F.col("y"))).first()
    return Figures(n, float(total) / n, right / n) if n else Figures(0, None, 0.0)


def head_accuracy(rows: DataFrame, head: Head, x: str = "x", y: str = "y") -> float:
    return head_figures(rows, head, x, y).accuracy


def train_head(train: DataFrame, val: DataFrame | None, n_features: int, n_classes: int,
               epochs: int, lr: float, momentum: float, batch_size: int = 4, seed: int = 42,
               on_epoch=None, decay_every: int | None = None) -> Head:
    """Fit a softmax head on rows from :func:`dealt_out`; the weights of the epoch with the best validation accuracy stay.

    Of equally good epochs the first counts; without ``val`` it is the last
    epoch.  The learning rate falls tenfold every ``decay_every`` epochs, and
    momentum starts anew with each.  ``on_epoch(epoch, head)`` is called after each epoch and may return
    True to stop early (used by sweeps that prune laggards).
    """
    head = Head(np.zeros((n_features, n_classes)), np.zeros(n_classes))
    best = None
    for epoch in range(epochs):
        ordered = train.sortWithinPartitions(F.xxhash64("_row", F.lit(seed), F.lit(epoch)), "_row").select("x", "y")
        rate = lr / 10 ** (epoch // decay_every) if decay_every else lr
        parts = ordered.mapInPandas(_sgd_task(head.weights, head.bias, rate, momentum, batch_size), TASK_OUT).collect()
        if not parts:
            raise ValueError("no rows to train on")
        n = sum(p.n for p in parts)
        head.weights = sum(np.array(p.w).reshape(n_features, n_classes) * p.n for p in parts) / n
        head.bias = sum(np.array(p.b) * p.n for p in parts) / n
        figures = head_figures(val, head) if val is not None else None
        head.history.append(Epoch(Figures(n, sum(p.loss for p in parts) / n, sum(p.right for p in parts) / n), figures))
        if figures is None or best is None or figures.accuracy > best[0]:
            best = (figures and figures.accuracy, head.weights, head.bias, epoch)
        if on_epoch is not None and on_epoch(epoch, head):
            break
    if best is not None:
        _, head.weights, head.bias, head.kept = best
    return head


def save_head(spark, head: Head, path: str) -> None:
    rows = [(j, [float(v) for v in head.weights[j]]) for j in range(head.weights.shape[0])]
    rows.append((-1, [float(v) for v in head.bias]))
    spark.createDataFrame(rows, "row int, values array<double>").coalesce(1).write.mode(
        "overwrite").parquet(path)


def load_head(spark, path: str) -> Head:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r.row)
    bias = np.array(rows[0].values)
    weights = np.array([r.values for r in rows[1:]])
    return Head(weights, bias)
