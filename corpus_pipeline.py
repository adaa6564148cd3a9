"""From raw documents to token ids, in stages that each write their result.

Run it with ``run(spark, folder)``; ``folder`` holds ``documents.parquet`` and
``benchmark.parquet``.  Every stage but the last returns the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import bpe, decontaminate, exact_dedup, language_id, simhash
from fleetlife.llm.storage import saved
from fleetlife.sources.tables import load


#: Numbers the rows of a stage's input, because ids can be missing or repeated.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, stored so that it stays the same."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` but for the rows named in ``dropped``.

    Those are stored first: Spark then knows their size before it plans the join,
    and doesn't shuffle all documents for the sake of a few numbers.
    """
    return docs.join(saved(dropped.select(ROW).distinct(), "dropped-rows"), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in which some language is recognised; texts without a letter go.

    Where no document names its language there is none to recognise, and every text with a letter stays.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(language_id.letters(F.col("text")) != "")
    named = language_id.with_language(docs, model, to="_language")
    return named.where(named["_language.lang_pred"] != language_id.UNKNOWN).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each exact text."""
    docs = _numbered(docs)
    return _without(docs, exact_dedup.exact_duplicates(docs, carry=(ROW,)).where("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    docs = _numbered(docs)
    groups = saved(simhash.near_duplicates(docs, key=ROW, width=4, distance=4).join(docs.select(ROW, "doc_id"), ROW), "near-duplicates")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")).select(f"first.{ROW}")
    return _without(docs, groups.join(first, ROW, "left_anti"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    docs = _numbered(docs)
    return _without(docs, decontaminate.benchmark_overlaps(docs, load(spark, folder, "benchmark"), key=ROW))


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the very same text."""
    return bpe.with_token_ids(docs.select("doc_id", "lang", "source", "text"), round_trip="round_trip").drop("text")


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("clean_of_benchmarks", clean_of_benchmarks),
    ("tokenised", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before wrote."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
