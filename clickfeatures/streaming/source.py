"""The page-view log as a stream, ingested under the batch rules."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.functions.timeparse import parse_event_time, time_reject_reason
from clickfeatures.schema import EVENT_COLUMNS, INGEST_COLUMNS, SOURCE_COLUMNS

#: Size of a micro-batch that isn't counted in files. Each batch opens and saves all state, whatever it brings.
BATCH_BYTES = 256 * 1024 * 1024


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) in the order they were written.

    A micro-batch takes ``files_per_batch`` files, or with None about ``BATCH_BYTES`` of files.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        # The file source watches folders; a single file is watched through its folder.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _bind(raw: DataFrame) -> DataFrame:
    names = raw.columns
    cols = [F.col(f"`{names[i]}`").alias(SOURCE_COLUMNS[i]) for i in range(len(SOURCE_COLUMNS))]
    return raw.select(*cols, *[F.col(c) for c in INGEST_COLUMNS])


def readable_events(raw: DataFrame) -> DataFrame:
    """Events whose time can be read, with all their copies."""
    bound = _bind(raw).withColumn("_ts", parse_event_time("date"))
    return (
        bound.filter(F.col("_ts").isNotNull())
        .withColumn("date", F.col("_ts"))
        .withColumn("userid", F.coalesce("userid", F.lit("")))
        .withColumn("sessionid", F.coalesce("sessionid", F.lit("")))
        .select(*EVENT_COLUMNS)
    )


def stream_events(raw: DataFrame) -> DataFrame:
    """Readable events, each event_id once across micro-batches.

    No watermark bounds the de-duplication: it would drop events that arrive
    later than it allows, and after one wrong date in the future all others.
    The ids seen are kept as state on disk instead.
    """
    return readable_events(raw).dropDuplicates(["event_id"])


def stream_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose time is missing or unreadable, each event_id once."""
    bound = _bind(raw)
    rejects = bound.filter(parse_event_time("date").isNull()).select(
        "event_id", "date", "userid", "sessionid", "received_at", time_reject_reason("date").alias("reason")
    )
    return rejects.dropDuplicates(["event_id"])
