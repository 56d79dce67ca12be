"""Named queries over stored tables: each applies one operator to a whole table.

They take ``(spark, tables_dir)`` and return what a consumer checks or joins:
keys, digests, counts and decisions.  The operators' modules return the texts,
spans and files themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import bpe, disclosure, embeddings, packing, quality, simhash, suffix_tree, url_filter, warc, whitening
from roadwatch.session import work_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and their decoded text, as counts and digests."""
    docs = table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode(spark, F.coalesce("text", F.lit(""))).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, "ids"), 256).alias("decoded_sha256"),
    )


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in 1024-token training sequences."""
    return packing.pack_documents(table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return quality.judge(docs).select("doc_id", *quality.MEASURES, "base_failed", "kept")


URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def score_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; one in seven is held out of the model."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return suffix_tree.score_documents(table(spark, tables_dir, "documents"), learn)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding vector."""
    return embeddings.link_vectors(table(spark, tables_dir, "embeddings"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight whitened components of every embedding, in fixed-point steps of 1/1024."""
    stored = table(spark, tables_dir, "embeddings")
    finite = stored.where("forall(embedding, x -> x is not null and abs(x) < double('inf'))")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    return whitening.whiten(finite.select("vec_id", steps.alias("embedding"))).withColumn("deviation", F.col("deviation").cast("long"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the words that give it away."""
    found = disclosure.find_disclosures(table(spark, tables_dir, "documents"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from WARC archives written, then normalised, in a new work folder."""
    written = warc.write_archives(table(spark, tables_dir, "pages"), work_folder(spark, "archives"))
    return warc.read_archives(warc.normalise_archives(written))
