"""Structured Streaming jobs: landing text files, scoring requests and readings, pruning sweeps.

Every job reads a folder of arriving files, keeps its progress in a
checkpoint folder, and writes each micro-batch into its own ``batch_id``
partition with dynamic partition overwrite, so a re-run of a batch after a
failure replaces its own output instead of adding to it.  Readers of the
output take, per key, the row of the latest batch (upsert semantics).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import runs as R
from ..operators.cleaning import clean_readings
from ..operators.scoring import score_latest
from ..operators.windows import latest_n
from ..plans.scoring import score_request_rows
from ..schema import READINGS_COLUMNS, READINGS_SCHEMA, ROLL_WIDTH
from ..sources import requests as rq
from ..sources import text
from ..sources.tables import read_with_names

REQUEST_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()),
                               T.StructField("sent_at", T.TimestampType()),
                               T.StructField("body", T.StringType())])
METRIC_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("step", T.IntegerType()),
                              T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
                              T.StructField("logged_at", T.TimestampType())])
PREDICTION_SCHEMA = "prediction_id long, model_name string, model_version int, unit_id long, cycle long, score double, predicted int, scored_at timestamp"

HELD = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READINGS_SCHEMA) + ", batch_id long"
SCORES = "unit_id long, dataset string, last_cycle long, margin double, prediction int, status string, batch_id long"
VERDICTS = ("model_name string, unit_id long, model_version int, cycle long, score double, predicted int, scored_at timestamp, "
            "n_scored long, batch_id long")
ANSWERS = "request_id long, unit_id long, last_cycle long, margin double, prediction int, status string, batch_id long"


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions=()) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partitions).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def latest_per_key(df: DataFrame, keys) -> DataFrame:
    """Upsert view of a batch-partitioned table: per key, the row of the highest batch_id."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").drop("_rk", "batch_id")


def _run(query, available_now: bool = True):
    q = query.trigger(availableNow=True).start() if available_now else query.start()
    q.awaitTermination()
    return q


def _pace(max_files: int | None) -> dict:
    """Source options that limit the files of a batch; without a limit a batch takes all that is there."""
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


# Landing sensor text files ---------------------------------------------------------------------


def file_lines(stream: DataFrame, root: str) -> DataFrame:
    """Whole-file rows (``value``, ``_metadata``) as ``path, line_no, line``; path relative to ``root``."""
    prefix = root.rstrip("/") + "/"
    path = F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{prefix}') + {len(prefix)})")
    body = F.regexp_replace("value", r"\n$", "")
    return stream.select(path.alias("path"), F.posexplode(F.split(body, "\n")).alias("_p", "line")).select(
        "path", (F.col("_p") + 1).cast("long").alias("line_no"), "line")


def ingest_sensor_files(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Land every new reading or truth file of ``landing`` (processed once, whole) into ``out``.

    Writes ``readings`` (partitioned by batch, dataset and split),
    ``quarantine`` and ``file_report``.  Runs until the folder is drained.
    """
    src = (spark.readStream.format("text").option("wholetext", True).options(**_pace(max_files))
           .option("recursiveFileLookup", True).load(landing).select("value", "_metadata"))
    lines = file_lines(src, landing if "://" in landing else os.path.abspath(landing))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        parsed = text.parse_reading_lines(df)
        _write_batch(parsed.filter("_ok").select(*text.TEXT_COLUMNS), os.path.join(out, "readings"), batch_id,
                     ("dataset", "split"))
        _write_batch(parsed.filter(~F.col("_ok")).select("path", "line_no", "line", "reason"),
                     os.path.join(out, "quarantine"), batch_id)
        _write_batch(text.file_report(df), os.path.join(out, "file_report"), batch_id)
        df.unpersist()

    _run(lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def landed_readings(spark: SparkSession, out: str) -> DataFrame:
    return read_with_names(spark, os.path.join(out, "readings"), "dataset", "split").select(*text.TEXT_COLUMNS)


# Scoring requests ------------------------------------------------------------------------------


def score_request_stream(spark: SparkSession, source: str, fit: DataFrame, weights, intercept: float,
                         out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Answer every new request of ``source`` once; answers are keyed by request_id under ``out``.

    Repeats and retries carry the body of the first call, so the stream's state
    keeps only the ids that have been answered, and no batch reads old answers.
    """
    fit = fit.persist()
    src = spark.readStream.schema(REQUEST_SCHEMA).options(**_pace(max_files)).parquet(source)

    def batch(df: DataFrame, batch_id: int) -> None:
        dec = rq.decode_split_json(df, keys=("request_id",), check_columns=True)
        _write_batch(score_request_rows(dec, fit, weights, intercept), os.path.join(out, "answers"), batch_id)

    first = src.select("request_id", "body").dropDuplicates(["request_id"])
    _run(first.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def request_answers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ANSWERS).parquet(os.path.join(out, "answers")).drop("batch_id")


# Scoring readings as they arrive -------------------------------------------------------------------


def _newest(table: DataFrame) -> DataFrame:
    """The last version in a table of which each batch writes a whole one; without rows if there is none."""
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id").eqNullSafe(F.lit(last))).drop("batch_id")


def score_reading_stream(spark: SparkSession, source: str, fit: DataFrame, weights, intercept: float,
                         out: str, checkpoint: str, max_files: int | None = None, n: int = ROLL_WIDTH) -> None:
    """Keep each engine's ``n`` highest cycles seen so far, and its current score.

    A batch is first cut to the ``n`` latest readings of each engine, before
    any shuffle by engine, then merged with those held from earlier batches: a
    later arrival replaces a held cycle.  ``held`` and ``scores`` have one
    whole version for each batch, made from the version before, so a batch
    that runs again gives the same.  Versions older than the last two that
    this run wrote are removed.
    """
    fit = fit.persist()
    src = spark.readStream.schema(READINGS_SCHEMA).options(**_pace(max_files)).parquet(source)
    held, scores = os.path.join(out, "held"), os.path.join(out, "scores")
    written: list[int] = []

    def latest(rows: DataFrame) -> DataFrame:
        return latest_n(clean_readings(rows), n).select(*READINGS_COLUMNS)

    def batch(df: DataFrame, batch_id: int) -> None:
        new = latest(df)
        if _exists(spark, held):
            old = _newest(spark.read.schema(HELD).parquet(held).where(F.col("batch_id") < batch_id))
            new = latest(old.unionByName(new))
        _write_batch(new, held, batch_id)
        now = spark.read.schema(HELD).parquet(held).where(F.col("batch_id") == batch_id).drop("batch_id")
        _write_batch(score_latest(now, fit, weights, intercept, n=n), scores, batch_id)
        written.append(batch_id)
        if len(written) > 2:
            done = written.pop(0)
            for table in (held, scores):
                _remove(spark, os.path.join(table, f"batch_id={done}"))

    _run(src.select(*READINGS_COLUMNS).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def reading_scores(spark: SparkSession, out: str) -> DataFrame:
    """The current score of every engine."""
    return _newest(spark.read.schema(SCORES).parquet(os.path.join(out, "scores")))


# Current logged verdicts -----------------------------------------------------------------------------


def verdict_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep each engine's latest logged prediction under each model, with how many were logged.

    Two states live in the checkpoint: the prediction ids seen, so that a repeat
    counts once however late it comes, and one verdict for each model and engine.
    Both are dealt out by their keys and commit together with the files read, so a
    restart neither loses nor recounts a row.  A batch writes the verdicts that it
    changed.
    """
    src = spark.readStream.schema(PREDICTION_SCHEMA).options(**_pace(max_files)).parquet(source)
    latest = F.max(F.struct("scored_at", "prediction_id", "model_version", "cycle", "score", "predicted")).alias("last")
    verdicts = (src.dropDuplicates(["prediction_id"]).groupBy("model_name", "unit_id").agg(latest, F.count("*").alias("n_scored"))
                .select("model_name", "unit_id", "last.model_version", "last.cycle", "last.score", "last.predicted", "last.scored_at", "n_scored"))

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(df, os.path.join(out, "verdicts"), batch_id)

    _run(verdicts.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint))


def current_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """One row for each model and engine: the verdict as the last batch that changed it left it."""
    return latest_per_key(spark.read.schema(VERDICTS).parquet(os.path.join(out, "verdicts")), ["model_name", "unit_id"])


# Pruning sweeps as metric logs arrive ----------------------------------------------------------------


def prune_run_stream(spark: SparkSession, source: str, runs: DataFrame, out: str, checkpoint: str,
                     max_files: int | None = None, slack: float = R.SLACK_FACTOR, delay: int = R.DELAY_STEPS) -> None:
    """Append arriving metric logs and re-decide pruning for the sweeps they touch.

    Logs may arrive late and out of order; each batch re-evaluates the slack
    rule for the touched sweeps over all logs known so far, and writes the
    decisions.  The latest decision per run is the current one.  Logs are
    stored by sweep, so a batch reads those of its own sweeps only.
    """
    children = runs.filter(F.col("run_type") == "sweep_child").select("run_id", "parent_run_id").persist()
    src = spark.readStream.schema(METRIC_SCHEMA).options(**_pace(max_files)).parquet(source)
    log = os.path.join(out, "log")
    decisions = os.path.join(out, "decisions")
    log_schema = T.StructType([*METRIC_SCHEMA.fields, T.StructField("parent_run_id", T.LongType())])

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.join(children, "run_id").persist()
        _write_batch(new, log, batch_id, ("parent_run_id",))
        touched = F.col("parent_run_id").isin([r[0] for r in new.select("parent_run_id").distinct().collect()])
        new.unpersist()
        if _exists(spark, log):
            vals = R.metric_rows(spark.read.schema(log_schema).parquet(log).where(touched), "best_val_acc").select("run_id", "step", "value")
            _write_batch(R.bandit_prune(children.where(touched), vals, slack, delay), decisions, batch_id)

    _run(src.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def prune_decisions(spark: SparkSession, out: str, runs: DataFrame) -> DataFrame:
    d = latest_per_key(spark.read.parquet(os.path.join(out, "decisions")), ["run_id"])
    children = runs.filter(F.col("run_type") == "sweep_child").select("parent_run_id", "run_id")
    return children.join(d.select("run_id", "pruned_step"), "run_id", "left").select(
        "parent_run_id", "run_id", F.col("pruned_step").cast("int"))
