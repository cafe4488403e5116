"""Stream outputs that stay exact across stops, restarts and replayed batches."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(spark: SparkSession, writer) -> None:
    """Process everything available now, then stop (resumable from the checkpoint).

    State is kept on disk, since it grows with the log. A query takes its
    settings when it starts, so the session's own are restored right after.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_files(df: DataFrame, path: str, checkpoint: str):
    """File sink: each micro-batch committed once through the sink's own log."""
    return df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )


def changelog(df: DataFrame, path: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """Update-mode rows, after ``finish``, written per batch id; a replayed batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(path, f"batch_id={batch_id}")
        )

    return df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The current table behind a changelog: the latest batch's row for each key."""
    log = spark.read.option("basePath", path).parquet(os.path.join(path, "batch_id=*"))
    latest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").drop("_n", "batch_id")
