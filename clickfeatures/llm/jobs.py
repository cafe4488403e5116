"""Corpus jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.llm import (
    bpe,
    clustering,
    decontamination,
    exact_dedup,
    html_text,
    language_model,
    licenses,
    quality,
    simhash,
    token_files,
    toxicity,
    warc,
)
from clickfeatures.sources.storage import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays, and how many copies there are."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def _held_out(part: int, parts: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the probability that it is toxic."""
    held_out = _held_out(2, 4)
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _predictions(toxicity.toxicity_scores(_table(spark, data_dir, "documents"), labels), held_out)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels that may be learnt from: doc_id, label."""
    return _table(spark, data_dir, "labels").where(~_held_out(0, 5)).select("doc_id", F.col("quality").alias("label"))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the probability that it is of good quality."""
    docs = _table(spark, data_dir, "documents")
    return _predictions(quality.quality_scores(docs, quality_labels(spark, data_dir)), _held_out(0, 5))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, digests of its token ids and of the text decoded from them."""
    return bpe.encode_texts(_table(spark, data_dir, "documents"), decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the licenses that it names or quotes."""
    return licenses.license_mentions(_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, finds them again by address and returns what their records say."""
    pages = _table(spark, data_dir, "pages")
    folder = new_output_dir(spark, "archive")
    index = warc.write_index(warc.write_archive(pages, folder), folder)
    records = warc.read_records(warc.lookup(index, pages.select("url")))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to compact files and returns what reading them back gives."""
    docs = _table(spark, data_dir, "documents")
    blocks, counts = token_files.write_tokens(docs, new_output_dir(spark, "tokens"))
    return token_files.read_tokens(blocks, counts, docs.schema["doc_id"].dataType.simpleString()).select(
        F.col("id").alias("doc_id"),
        "start",
        F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def benchmark_leak_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, data_dir, "pages")
    return html_text.extract_text(pages, keep=["url"]).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding, its cluster, with digests of the cluster's centroid and how tight clusters are."""
    members, centroids = clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))
    total = centroids.agg(F.coalesce(F.sum("inertia"), F.lit(0)).alias("inertia")).first()[0]
    described = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its likelihood under a language model learnt from the others' part of the corpus."""
    held_out = _held_out(0, 10)
    scores = language_model.text_likelihoods(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
