"""Each operator applied to the table it is meant for: functions of a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import mixing, near_vectors, nearest, packing, phrases, quality, secret_scan, simhash, token_files, toxicity, url_rules, warc
from ..sources.tables import read_table

#: One label in four is set aside to measure the toxicity classifier.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
TOXIC_FROM = 0.3
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Shares of the kept tokens; other sources split the rest by the root of their size, other languages share theirs.
MIX_TARGETS = {"source": {"src0": 0.2}, "lang": {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}}


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-like strings in all documents, scored as secrets."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels that are held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(f"not ({HELD_OUT})")
    scored = toxicity.toxicity_scores(docs, labels)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides about each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether its quality is usual for its language and source."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    return warc.warc_summary(read_table(spark, tables_dir, "pages"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep for the wanted shares of sources, languages and topics."""
    return mixing.mix(read_table(spark, tables_dir, "documents"), MIX_TARGETS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    return nearest.top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back."""
    return token_files.token_files_summary(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings that point nearly the same way."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that belong together most, per language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
