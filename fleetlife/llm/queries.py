"""The corpus jobs over a data folder's tables, one function for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import bpe, decontaminate, exact_dedup, language_id, licenses, personal_data, quality, search, simhash, warc
from fleetlife.session import job_dir
from fleetlife.sources.tables import load


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text of ``documents``, with the digest of its text without white space."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(exact_dedup.normalised(F.col("text")), 256))
    return (exact_dedup.exact_duplicates(docs, carry=("text_sha256",))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``, with digests of the ids and of what they decode to."""
    docs = bpe.with_token_ids(load(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(bpe.decoded(docs), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a ``benchmark`` item, and where."""
    return decontaminate.benchmark_overlaps(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def held_out(key: str) -> Column:
    """A fixed third of the keys, never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the labelled ones outside the held-out third."""
    docs = load(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out("doc_id")))
    return (language_id.with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "language.*"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose SimHash fingerprints chain together within four bits."""
    found = simhash.near_duplicates(load(spark, folder, "documents"), width=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def _of_kind(kind: str):
    return lambda s: s["kind"] == kind


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts, where it is, the words that give it away, and a digest of the text without them."""
    found = personal_data.personal_data(load(spark, folder, "documents"))
    base = F.concat(*[_listed(k, F.col(k)) for k in personal_data.PATTERNS])
    words = F.concat(*[_listed(k, F.filter("words", _of_kind(k))) for k in ("hint", "leak")])
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.PATTERNS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, words), ",").alias("spans"),
                        F.sha2("sanitised", 256).alias("sanitised_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all ``documents``."""
    return licenses.license_notices(load(spark, folder, "documents"), licenses.license_templates(spark))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to WARC archives, and return what the archives then say about each page."""
    path = job_dir(spark, "archives")
    warc.write_archives(load(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).try_cast("long")
    return warc.read_archives(spark, path, payloads=False).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each ``benchmark`` item best."""
    return search.ranked_documents(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model of the labelled ones outside the held-out third."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, load(spark, folder, "labels").where(~held_out("doc_id")))
    return quality.with_quality(docs, model, to="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
