"""Image classifier heads: transfer-learning head, random sweep with pruning, and a table classifier.

Run as a script to train a head from a data folder::

    python -m fleetlife.plans.heads --data-dir DIR --epochs 25 --learning-rate 0.001 \
        --momentum 0.9 --output-dir OUT
"""

from __future__ import annotations

import argparse
import os
import threading
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import heads as hd
from ..operators import images as im
from ..operators.runs import DELAY_STEPS, SLACK_FACTOR
from ..session import job_dir
from ..sources.run_log import Run, now, save_runs
from . import images

BACKBONE = "resnet18_v1"
#: Epochs after which the learning rate of a fine-tuned head falls.
DECAY_EPOCHS = 7
LR_RANGE = (0.0005, 0.005)
MOMENTUM_RANGE = (0.9, 0.99)


def labelled_embeddings(spark: SparkSession, folder: str, backbone: str = BACKBONE) -> DataFrame:
    """Embeddings of one backbone (repeats once, NaN vectors left out) with split and label from the scan."""
    e = images.embeddings(spark, folder).filter(F.col("backbone") == backbone)
    e = e.filter(~F.exists("embedding", lambda x: F.isnan(x) | x.isNull()))
    scan = images.scan_rows(spark, folder).select("path", "split", "label")
    return e.join(scan, "path").select("path", "split", F.col("label").alias("y"),
                                       F.col("embedding").cast("array<double>").alias("x"))


def stored_embeddings(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The labelled embeddings written once, so that no epoch decodes an image again."""
    rows, path = labelled_embeddings(spark, folder), os.path.join(out, "embeddings")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _predict(rows: DataFrame, head: hd.Head) -> DataFrame:
    probs = im.softmax(im.linear_head_logits(F.col("x"), head.weights.tolist(), head.bias.tolist()))
    p = rows.withColumn("_p", probs).withColumn("predicted", im.argmax(F.col("_p")))
    return p.select("path", F.col("y").cast("int").alias("label"), "predicted",
                    F.element_at("_p", F.col("predicted") + 1).alias("probability"))


def train_transfer_head(spark: SparkSession, folder: str, epochs: int = 25, learning_rate: float = 0.001,
                        momentum: float = 0.9, out_dir: str | None = None) -> DataFrame:
    """Fit a softmax head on training embeddings (SGD with momentum), save it, predict the val images."""
    out = out_dir or job_dir(spark, "transfer_head")
    rows = stored_embeddings(spark, folder, out)
    train, val = hd.dealt_out(rows.filter(F.col("split") == "train")), rows.filter(F.col("split") == "val")
    n_classes = rows.agg(F.max("y")).first()[0] + 1
    head = hd.train_head(train, val, 64, n_classes, epochs, learning_rate, momentum)
    train.unpersist()
    hd.save_head(spark, head, os.path.join(out, "head"))
    return _predict(val, hd.load_head(spark, os.path.join(out, "head")))


def fine_tune_image_head(spark: SparkSession, folder: str, epochs: int = 25, batch_size: int = 4, learning_rate: float = 0.001,
                         momentum: float = 0.9, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Train the image head epoch by epoch, and report how each epoch did on the training and the validation images.

    The learning rate falls tenfold every DECAY_EPOCHS epochs.  The head of
    the epoch with the highest validation accuracy, the earliest of equals, is
    saved as ``head`` under ``out_dir``, beside the record of the run.
    ``best_val_acc`` is the highest validation accuracy up to a row.
    """
    out, started = out_dir or job_dir(spark, "fine_tuned_head"), now()
    rows = stored_embeddings(spark, folder, out)
    train, val = hd.dealt_out(rows.filter(F.col("split") == "train")), rows.filter(F.col("split") == "val")
    n_classes = rows.agg(F.max("y")).first()[0] + 1
    head = hd.train_head(train, val, 64, n_classes, epochs, learning_rate, momentum, batch_size, seed, decay_every=DECAY_EPOCHS)
    train.unpersist()
    hd.save_head(spark, head, os.path.join(out, "head"))
    log, best = [], 0.0
    for epoch, figures in enumerate(head.history):
        log.append((epoch, "train", *figures.train, best, epoch == head.kept))
        best = max(best, figures.val.accuracy)
        log.append((epoch, "val", *figures.val, best, epoch == head.kept))
    save_runs(spark, out, "image-head-train", [
        Run("train", started, now(), params={"learning_rate": learning_rate, "momentum": momentum, "epochs": epochs},
            metrics=[(step, "best_val_acc", row[5]) for step, row in enumerate(log)])])
    return spark.createDataFrame(log, "epoch int, phase string, n long, loss double, accuracy double, best_val_acc double, kept boolean")


def sample_settings(n: int, seed: int):
    """``n`` (learning rate, momentum) pairs drawn uniformly from the sweep ranges."""
    rng = np.random.default_rng(seed)
    return [(float(rng.uniform(*LR_RANGE)), float(rng.uniform(*MOMENTUM_RANGE))) for _ in range(n)]


def sweep_image_head(spark: SparkSession, folder: str, trials: int = 8, concurrent: int = 4,
                     epochs: int = 30, seed: int = 42, slack: float = SLACK_FACTOR,
                     delay: int = DELAY_STEPS, out_dir: str | None = None) -> DataFrame:
    """Random search over learning rate and momentum, ``concurrent`` trials at a time.

    Each trial logs its best validation accuracy twice per epoch (before and
    after the epoch's update, as a train-then-validate loop does).  A trial
    is stopped at the first logged step >= ``delay`` where its best is below
    the sweep leader / (1 + slack).  The sweep is recorded under ``out_dir``
    in the layouts of ``runs`` and ``run_metrics``; the result has one row per trial.
    """
    out = out_dir or job_dir(spark, "head_sweep")
    rows = stored_embeddings(spark, folder, out)
    train, val = hd.dealt_out(rows.filter(F.col("split") == "train")), rows.filter(F.col("split") == "val").persist()
    n_classes = rows.agg(F.max("y")).first()[0] + 1
    settings = sample_settings(trials, seed)
    lock = threading.Lock()
    logs: dict[int, dict[int, float]] = {i: {} for i in range(trials)}
    state, times = {}, {}

    def leader(step):
        return max((v for t in logs.values() for s, v in t.items() if s <= step), default=None)

    def run(i):
        lr, mom = settings[i]
        best, started = [0.0], now()

        def on_epoch(epoch, head):
            acc = head.history[-1].val.accuracy
            with lock:
                steps = [(2 * epoch, best[0])]
                best[0] = max(best[0], acc)
                steps.append((2 * epoch + 1, best[0]))
                for s, v in steps:
                    logs[i][s] = v
                for s, v in steps:
                    lead = leader(s)
                    if s >= delay and lead is not None and v < lead / (1 + slack):
                        state[i] = ("Canceled", s, epoch + 1)
                        return True
            return False
        hd.train_head(train, val, 64, n_classes, epochs, lr, mom, seed=seed + i, on_epoch=on_epoch)
        with lock:
            state.setdefault(i, ("Completed", None, epochs))
            times[i] = started, now()

    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        list(pool.map(run, range(trials)))
    train.unpersist()
    val.unpersist()
    recs = []
    for i, (lr, mom) in enumerate(settings):
        status, pruned, ran = state[i]
        final = logs[i][max(logs[i])] if logs[i] else None
        recs.append((i, lr, mom, status, ran, final, pruned))
    df = spark.createDataFrame(pd.DataFrame(recs, columns=["trial", "learning_rate", "momentum", "status",
                                                           "epochs_run", "final_best", "pruned_step"]),
                               "trial int, learning_rate double, momentum double, status string, "
                               "epochs_run int, final_best double, pruned_step int")
    save_runs(spark, out, "image-head-sweep", [
        Run("sweep_child", *times[i], i, state[i][0], {"learning_rate": lr, "momentum": mom, "epochs": epochs},
            [(s, "best_val_acc", v) for s, v in sorted(logs[i].items())]) for i, (lr, mom) in enumerate(settings)], parent_type="sweep")
    w = Window.orderBy(
        F.col("final_best").desc_nulls_last(), "trial")
    return df.withColumn(
        "rank", F.row_number().over(w).cast("int")).withColumn("is_best", F.col("rank") == 1)


FEATURES = T.StructType([T.StructField("path", T.StringType()),
                         T.StructField("x", T.ArrayType(T.DoubleType()))])


def image_features(px: np.ndarray, grid: int = 4) -> np.ndarray:
    """Features of one image: the normalised 224 crop pooled to a grid, plus channel means and deviations."""
    t = im.normalize(im.resize_crop(px))
    c, h, w = t.shape
    pooled = t.reshape(c, grid, h // grid, grid, w // grid).mean(axis=(2, 4)).reshape(-1)
    return np.concatenate([pooled, t.mean(axis=(1, 2)), t.std(axis=(1, 2))]).astype(np.float64)


def _feature_batches(batches):
    for b in batches:
        rows = [(r.path, image_features(im._pixels(r)).tolist()) for r in b.itertuples(index=False)]
        yield pd.DataFrame(rows, columns=FEATURES.names)


def classify_image_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Class label and probability for every decodable image, from a classifier fitted on the train split.

    Each image goes through the evaluation transform (resize, centre crop,
    normalise); pooled pixels and channel statistics feed a multinomial
    logistic regression.
    """
    out = out_dir or job_dir(spark, "image_classifier")
    d = images.decoded_files(spark, folder).filter(F.col("reason").isNull())
    feats = d.select("path", "height", "width", "channels", "pixels").mapInPandas(_feature_batches, FEATURES)
    scan = images.scan_rows(spark, folder, d).select("path", "split", "label")
    rows = feats.join(scan, "path").withColumn("features", array_to_vector("x")).withColumn(
        "y", F.col("label").cast("double"))
    model = LogisticRegression(family="multinomial", labelCol="y", featuresCol="features",
                               regParam=0.01, maxIter=200).fit(rows.filter(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(out, "model"))
    idx = images.class_index(spark, folder).withColumnRenamed("label", "predicted")
    p = model.transform(rows).withColumn("predicted", F.col("prediction").cast("int"))
    p = p.withColumn("probability", F.element_at(vector_to_array("probability"), F.col("predicted") + 1))
    return p.join(idx, "predicted", "left").select("path", "split", F.col("label").cast("int"), "predicted",
                                                   "class_name", "probability")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description="Train an image classifier head on an embedding table.")
    ap.add_argument("--data-dir", required=True)
    ap.add_argument("--epochs", type=int, default=25)
    ap.add_argument("--learning-rate", type=float, default=0.001)
    ap.add_argument("--momentum", type=float, default=0.9)
    ap.add_argument("--output-dir", required=True)
    a = ap.parse_args(argv)
    from ..session import build_session
    spark = build_session(app="fleetlife-train-head")
    preds = train_transfer_head(spark, a.data_dir, a.epochs, a.learning_rate, a.momentum, a.output_dir)
    preds.write.mode("overwrite").parquet(os.path.join(a.output_dir, "val_predictions"))
    acc = preds.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    print(f"val accuracy {acc:.4f}")


if __name__ == "__main__":
    main()
