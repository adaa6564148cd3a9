"""Jobs over the labelled image tree, its archives and its embedding table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import images as im
from ..session import job_dir
from ..sources.tables import load

# An example two-class head over the 64 embedding values, used when no fitted
# head is given: it contrasts the first and second halves of the embedding.
EXAMPLE_HEAD_WEIGHTS = [[0.1, -0.1] if j < 32 else [-0.1, 0.1] for j in range(64)]
EXAMPLE_HEAD_BIAS = [0.0, 0.0]


def decoded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every image file decoded (or with the reason it could not be), with split and class from the path."""
    files = load(spark, folder, "image_files").select("path", "content")
    return im.decode_images(files).withColumns({"split": im.path_split(), "class_name": im.path_class()})


def scan_rows(spark: SparkSession, folder: str, decoded: DataFrame | None = None) -> DataFrame:
    d = decoded if decoded is not None else decoded_files(spark, folder)
    ok = d.filter(F.col("reason").isNull())
    idx = im.class_index(ok)
    return ok.join(idx, "class_name")


def scan_image_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decodable images with split, class, label and size; undecodable files go to quarantine."""
    out = out_dir or job_dir(spark, "image_scan")
    d = decoded_files(spark, folder)
    d.write.mode("overwrite").parquet(os.path.join(out, "decoded"))
    d = spark.read.parquet(os.path.join(out, "decoded"))
    d.filter(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))
    return scan_rows(spark, folder, d).select("path", "split", "class_name", "label", "height", "width",
                                              "channels")


def class_index(spark: SparkSession, folder: str) -> DataFrame:
    ok = decoded_files(spark, folder).filter(F.col("reason").isNull())
    return im.class_index(ok).select("class_name", "label")


def image_set_summary(spark: SparkSession, folder: str) -> DataFrame:
    d = decoded_files(spark, folder)
    return d.groupBy("split", "class_name").agg(
        F.count_if(F.col("reason").isNull()).alias("n_images"),
        F.count_if(F.col("reason").isNotNull()).alias("n_bad"))


def images_resize_crop(spark: SparkSession, folder: str) -> DataFrame:
    return im.images_resize_crop(decoded_files(spark, folder).filter(F.col("reason").isNull()))


def images_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return im.images_normalize(decoded_files(spark, folder).filter(F.col("reason").isNull()))


def images_augment(spark: SparkSession, folder: str, epochs: int = 25, seed: int = 42) -> DataFrame:
    """The training images of every epoch; ``pixels`` holds PNGs, because raw crops take many times the space of the images."""
    train = decoded_files(spark, folder).filter(F.col("reason").isNull() & (F.col("split") == "train"))
    return im.images_augment(train, epochs, seed, packed=True)


def shuffle_batches(spark: SparkSession, folder: str, epochs: int = 25, batch_size: int = 4,
                    seed: int = 42) -> DataFrame:
    train = scan_rows(spark, folder).filter(F.col("split") == "train")
    return im.shuffle_batches(train, epochs, batch_size, seed)


def explode_image_archives(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Image members of every readable archive; unreadable archives are written to quarantine."""
    out = out_dir or job_dir(spark, "archive_members")
    m = im.explode_archives(load(spark, folder, "image_archives"))
    m.write.mode("overwrite").parquet(os.path.join(out, "members"))
    m = spark.read.parquet(os.path.join(out, "members"))
    m.filter(F.col("reason").isNotNull()).select(F.col("archive").alias("path"), "reason").write.mode(
        "overwrite").parquet(os.path.join(out, "quarantine"))
    return m.filter(F.col("reason").isNull()).select("archive", "member", "split", "class_name", "size")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding rows with exact repeats once."""
    return load(spark, folder, "image_embeddings").dropDuplicates(["path", "backbone"])


def softmax_scores(spark: SparkSession, folder: str, weights=EXAMPLE_HEAD_WEIGHTS,
                   bias=EXAMPLE_HEAD_BIAS) -> DataFrame:
    e = embeddings(spark, folder)
    has_nan = F.exists("embedding", lambda x: F.isnan(x) | x.isNull())
    probs = im.softmax(im.linear_head_logits(F.col("embedding"), weights, bias))
    return e.select("path", "backbone", F.when(~has_nan, probs).alias("probs"))


def argmax_class(spark: SparkSession, folder: str, weights=EXAMPLE_HEAD_WEIGHTS,
                 bias=EXAMPLE_HEAD_BIAS) -> DataFrame:
    s = softmax_scores(spark, folder, weights, bias).withColumn(
        "label", F.when(F.col("probs").isNotNull(), im.argmax(F.col("probs"))))
    idx = class_index(spark, folder)
    j = s.join(idx, "label", "left")
    return j.select("path", "backbone", "label", F.when(F.col("label").isNotNull(), F.col("class_name"))
                    .alias("class_name"),
                    F.when(F.col("label").isNotNull(), F.element_at("probs", F.col("label") + 1))
                    .alias("probability"))


def tensor_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as a ``{"data": [[...]]}`` request body, and the body read back as floats."""
    e = embeddings(spark, folder)
    clean = F.transform("embedding", lambda x: F.when(~F.isnan(x), x))
    body = F.to_json(F.struct(F.array(clean).alias("data")))
    schema = T.StructType([T.StructField("data", T.ArrayType(T.ArrayType(T.FloatType())))])
    b = e.select("path", "backbone", body.alias("body"))
    return b.withColumn("decoded", F.from_json("body", schema)["data"][0])


def format_image_response(spark: SparkSession, folder: str, weights=EXAMPLE_HEAD_WEIGHTS,
                          bias=EXAMPLE_HEAD_BIAS) -> DataFrame:
    """The image scorer's answer: ``{"label": <class>, "probability": "<decimal text>"}``."""
    a = argmax_class(spark, folder, weights, bias)
    resp = F.to_json(F.struct(F.col("class_name").alias("label"),
                              F.col("probability").cast("string").alias("probability")))
    return a.select("path", "backbone", F.when(F.col("class_name").isNotNull(), resp).alias("response"))
