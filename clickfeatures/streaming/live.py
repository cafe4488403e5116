"""The streaming jobs. Each runs over everything available, can be stopped
and run again with the same ``out`` folder (it resumes from its checkpoints),
and returns the current result read back from its sink.

A micro-batch takes ``files_per_batch`` files, or with None as many as make up
``source.BATCH_BYTES``, which suits a backlog of many small files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.functions.columns import amount, is_purchase
from clickfeatures.operators.windows import SESSION_KEYS
from clickfeatures.sources.clickstream import EVENTS_SQL, EVENTS_TABLE_SQL
from clickfeatures.streaming import sinks, source, visits, windows


def _store_events(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Events to ``out/events``, each event_id once."""
    rows = os.path.join(out, "events")
    sinks.run_to_end(spark, sinks.append_files(source.stream_events(raw), rows,
                                               os.path.join(out, "_checkpoints", "events")))
    return spark.read.parquet(rows)


def ingest_stream(spark: SparkSession, path: str, out: str, files_per_batch: int | None = 1) -> DataFrame:
    """Events to ``out/events`` and quarantined rows to ``out/rejects``, each event_id once."""
    raw = source.read_stream(spark, path, files_per_batch)
    events = _store_events(spark, raw, out)
    sinks.run_to_end(spark, sinks.append_files(source.stream_rejects(raw), os.path.join(out, "rejects"),
                                               os.path.join(out, "_checkpoints", "rejects")))
    return events


def hourly_page_counts(spark: SparkSession, path: str, out: str, files_per_batch: int | None = 1) -> DataFrame:
    """Events per (UTC hour of event time, page type), updated as late events arrive."""
    events = source.stream_events(source.read_stream(spark, path, files_per_batch))
    counts = events.groupBy(F.window("date", "1 hour").alias("w"), "page_type").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "page_type", "events")
    log = os.path.join(out, "changes")
    sinks.run_to_end(spark, sinks.changelog(counts, log, os.path.join(out, "_checkpoints", "counts")))
    return sinks.latest_rows(spark, log, ["window_start", "page_type"])


def running_user_totals(spark: SparkSession, path: str, out: str, files_per_batch: int | None = 1) -> DataFrame:
    """Per user events, purchases, revenue and last seen time, updated per micro-batch."""
    events = source.stream_events(source.read_stream(spark, path, files_per_batch))
    totals = events.groupBy("userid").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(is_purchase(), 1).otherwise(0)).cast("long").alias("purchases"),
        F.sum(F.when(is_purchase(), amount()).otherwise(0.0)).alias("revenue"),
        F.max("date").alias("last_seen"),
    )
    log = os.path.join(out, "changes")
    sinks.run_to_end(spark, sinks.changelog(totals, log, os.path.join(out, "_checkpoints", "totals")))
    return sinks.latest_rows(spark, log, ["userid"])


def session_features(spark: SparkSession, path: str, out: str, files_per_batch: int | None = 1) -> DataFrame:
    """Each visit's in-visit features at its last event; ``out/changes`` gets the visits that a micro-batch touches."""
    events = source.readable_events(source.read_stream(spark, path, files_per_batch))
    log, checkpoint = os.path.join(out, "changes"), os.path.join(out, "_checkpoints", "visits")
    rows = visits.visits_with_events(events)
    sinks.run_to_end(spark, sinks.changelog(rows, log, checkpoint, finish=visits.latest_features))
    return sinks.latest_rows(spark, log, SESSION_KEYS)


def activity_windows(spark: SparkSession, path: str, out: str, files_per_batch: int | None = 1) -> DataFrame:
    """Store events in ``out/events``, report closed windows to ``out/closed``; return the windows of all events so far."""
    events = _store_events(spark, source.read_stream(spark, path, files_per_batch), out)
    arriving = spark.readStream.schema(events.schema).parquet(os.path.join(out, "events"))
    sinks.run_to_end(spark, sinks.append_files(windows.closing_windows(arriving), os.path.join(out, "closed"),
                                               os.path.join(out, "_checkpoints", "closed")))
    return windows.activity_windows(events)


def session_windows(spark: SparkSession, path: str, out: str, files_per_batch: int | None = 1) -> DataFrame:
    return windows.as_session_windows(activity_windows(spark, path, out, files_per_batch))


def cart_abandonment(spark: SparkSession, path: str, out: str, files_per_batch: int | None = 1) -> DataFrame:
    """Windows that reached the cart without a purchase: those still open at the end included."""
    return windows.as_cart_abandonment(activity_windows(spark, path, out, files_per_batch))


# Reference SQL (DuckDB): the final result of each stream, computed over all events at once.
STREAM_INGEST_RESTART_SQL = EVENTS_TABLE_SQL

STREAM_HOURLY_PAGE_COUNTS_SQL = EVENTS_SQL + """
SELECT date_trunc('hour', date) AS window_start, date_trunc('hour', date) + INTERVAL 1 HOUR AS window_end,
  page_type, count(*) AS events FROM ev GROUP BY 1, 2, 3
"""

STREAM_RUNNING_USER_TOTALS_SQL = EVENTS_SQL + """
SELECT userid, count(*) AS events, count(*) FILTER (WHERE page_type = 'success') AS purchases,
  coalesce(sum(coalesce(cart_amount, 0)) FILTER (WHERE page_type = 'success'), 0) AS revenue, max(date) AS last_seen
FROM ev GROUP BY userid
"""

_ACTIVITY_WINDOWS_SQL = EVENTS_SQL + """,
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY userid ORDER BY t, event_id) < 1800000000 THEN 0 ELSE 1 END AS brk
      FROM ev),
w AS (SELECT *, sum(brk) OVER (PARTITION BY userid ORDER BY t, event_id) AS wid FROM g),
win AS (
  SELECT userid, wid, min(date) AS window_start, max(date) + INTERVAL 30 MINUTE AS window_end, count(*) AS events,
    count(*) FILTER (WHERE page_type = 'success') AS purchases, count(*) FILTER (WHERE page_type = 'cart') AS cart_events,
    arg_max(coalesce(cart_amount, 0), (t, event_id)) FILTER (WHERE page_type = 'cart') AS last_cart_amount
  FROM w GROUP BY userid, wid
)
"""

STREAM_SESSION_WINDOWS_SQL = _ACTIVITY_WINDOWS_SQL + """
SELECT userid, window_start, window_end, events, purchases FROM win
"""

STREAM_CART_ABANDONMENT_SQL = _ACTIVITY_WINDOWS_SQL + """
SELECT userid, window_start, window_end, cart_events, last_cart_amount FROM win WHERE cart_events > 0 AND purchases = 0
"""
