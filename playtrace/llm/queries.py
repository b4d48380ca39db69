"""The text operators applied to the tables of a folder.

Each function takes a session and a folder with ``documents.parquet`` and, where
needed, ``labels.parquet``, ``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage
from . import (
    decontamination, exact_dedup, language_id, license_scan, line_dedup, near_dedup, packing, sharding, top_k_search, toxicity,
    url_filter,
)
from .text import sha256_hex

#: Hosts and folders whose pages are known to be wanted or not.
URL_RULES = {
    "net/": url_filter.BLOCK, "example.net/en/": url_filter.ALLOW, "example.com/de/": url_filter.BLOCK, "org/fr/": url_filter.ALLOW,
}
SHARDS = 8


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A number below ``folds`` that depends on the id alone."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text as another, and which one of them stays."""
    return exact_dedup.exact_copies(table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents refer to."""
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others can test it."""
    docs = table(spark, tables_dir, "documents")
    costs = toxicity.character_model(docs)
    learned = toxicity.learn_from_labels(docs, table(spark, tables_dir, "labels").filter(fold("doc_id", 5) != 0), costs)
    return toxicity.score_toxicity(docs, costs, learned).withColumn("held_out", fold("doc_id", 5) == 0)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the others can test it."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train_on(docs.filter(fold("doc_id", 4) != 2))
    return language_id.identify_languages(docs, model).withColumn("held_out", fold("doc_id", 4) == 2)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=80)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by their URLs; what pages with similar URLs say decides where no kept rule does."""
    model = url_filter.learn_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    pages = url_filter.judge_contents(table(spark, tables_dir, "pages").select("page_id", "url", "html"), model)
    return url_filter.filter_urls(cut_lineage(pages), URL_RULES, judged_col="judged")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"))


def without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because many others have them, and a digest of what stays."""
    return line_dedup.drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256")
    )


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard. Shards differ by one row at most."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    return decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest scores for every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_k_search.top_k(vectors, vectors.filter("vec_id % 100 = 0"))
