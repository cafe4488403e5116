"""From raw documents to training tokens.

Documents pass, in this order, a quality filter, exact and near-duplicate
removal and benchmark decontamination; what is left is encoded. Each stage
works on all that the one before kept, and is stored before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.llm import bpe, decontamination, exact_dedup, jobs, quality, simhash
from clickfeatures.llm.tables import delete_folder, passing_tables
from clickfeatures.sources.storage import new_output_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.drop_low_quality(docs, jobs.quality_labels(spark, data_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, token ids and their number."""
    return bpe.encode_texts(docs).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality filter", keep_quality),
    ("exact de-duplication", keep_one_copy),
    ("near de-duplication", keep_one_near_copy),
    ("benchmark decontamination", keep_unleaked),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; each result is stored and read again.

    What a stage wrote on the way, and the result that it started from, is
    deleted once its own result is stored.
    """
    docs, last = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        with passing_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        if last:
            delete_folder(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
