"""Page views that lost their session id, given back to the visit they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import MICROS_PER_SECOND
from clickfeatures.operators.scan import chunk_of, scan_visits
from clickfeatures.sources.clickstream import EVENTS_SQL
from clickfeatures.sources.storage import new_output_dir

#: A user without a page for this long has left.
INACTIVE_SECONDS = 30 * 60


def repair_sessions(events: DataFrame) -> DataFrame:
    """De-duplicated events with missing session ids filled in, and ``repaired`` where that changed one.

    A user's events are cut into activity windows by half an hour of
    inactivity. An event without a session id takes that of the nearest earlier
    event of its window that has one, else of the nearest later one; a window
    without any gets a new id after its first event. Events without a user id
    come from many people and stay as they are.
    """
    found = _found_ids(events)
    repaired = events.join(found, "event_id", "left").withColumn("repaired", F.col("_found").isNotNull())
    return repaired.withColumn("sessionid", F.coalesce("_found", "sessionid")).select(*events.columns, "repaired")


def _found_ids(events: DataFrame) -> DataFrame:
    """The new session id (``_found``) of each event that lost its own, by event_id.

    Only users who lost an id are put in order, and only by the columns that
    tell windows apart, which are stored once. The scans run by day, so that a
    user who never pauses spreads over many tasks.
    """
    lost, order = F.col("sessionid") == "", ["_chunk", "t", "event_id"]
    path = new_output_dir(events.sparkSession, "event-times")
    events.where("userid != ''").select("userid", "sessionid", "event_id", F.unix_micros("date").alias("t")).write.parquet(path)
    known = events.sparkSession.read.parquet(path).withColumn("_chunk", chunk_of(F.col("t")))
    timed = scan_visits(known.join(known.where(lost).select("userid").distinct(), "userid", "left_semi"), order, lags=["t"])

    place = F.struct("t", "event_id")
    begins = F.coalesce(F.col("t") - F.col("lag_t") >= INACTIVE_SECONDS * MICROS_PER_SECOND, F.lit(True))
    marked = timed.select(
        "userid", "sessionid", *order,
        F.when(begins, place).alias("begin"),
        F.when(~lost, F.struct(place.alias("place"), "sessionid")).alias("own"),
    )
    near = scan_visits(marked, order, prior_last=["begin", "own"], later_first=["begin", "own"]).where(lost)
    begin = F.coalesce("begin", "last_begin")
    same_window_later = F.col("next_begin").isNull() | (F.col("next_own.place") < F.col("next_begin"))
    return near.select("event_id", F.coalesce(
        F.when(F.col("last_own.place") >= begin, F.col("last_own.sessionid")),
        F.when(same_window_later, F.col("next_own.sessionid")),
        F.concat(F.lit("visit-"), begin["event_id"].cast("string")),
    ).alias("_found"))


# Reference SQL (DuckDB).
MISSING_SESSION_REPAIR_SQL = EVENTS_SQL + """,
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY userid ORDER BY t, event_id) < 1800000000 THEN 0 ELSE 1 END AS brk FROM ev),
w AS (SELECT *, sum(brk) OVER (PARTITION BY userid ORDER BY t, event_id) AS wid, nullif(sessionid, '') AS own FROM g),
f AS (
  SELECT event_id, userid, sessionid, coalesce(
    last_value(own IGNORE NULLS) OVER (PARTITION BY userid, wid ORDER BY t, event_id),
    first_value(own IGNORE NULLS) OVER (PARTITION BY userid, wid ORDER BY t, event_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    'visit-' || first_value(event_id) OVER (PARTITION BY userid, wid ORDER BY t, event_id)) AS found
  FROM w
)
SELECT event_id, userid, CASE WHEN userid = '' THEN sessionid ELSE found END AS sessionid,
  userid <> '' AND sessionid = '' AS repaired FROM f
"""
