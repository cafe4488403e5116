"""Credit for visits and purchases to the outside sites that bring visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import amount, is_purchase
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL
from clickfeatures.operators.scan import chunk_of, scan_visits
from clickfeatures.operators.windows import SESSION_KEYS


def url_host(url: Column) -> Column:
    """The lower-case text between the first "://" and the next "/", "?", "#" or the end; null if none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def traffic_source_attribution(events: DataFrame) -> DataFrame:
    """Visits, purchases and revenue by source; null stands for no outside site.

    A visit's source is the host that its first event was referred from,
    unless that is the shop itself. A purchase is credited to the source of
    the user's latest visit that has one, its own included. Finding it is a
    scan over visits in chunks, so no task holds all visits of a heavy user.
    """
    t = F.unix_micros("date")
    visits = events.groupBy(*SESSION_KEYS).agg(
        F.min(t).alias("start_t"),
        F.min_by(F.struct("referrer_url", "current_url"), F.struct(t, "event_id")).alias("first"),
        F.sum(is_purchase().cast("long")).alias("purchases"),
        F.sum(F.when(is_purchase(), amount()).otherwise(0.0)).alias("revenue"),
    )
    host = url_host(F.col("first.referrer_url"))
    visits = visits.select(
        *SESSION_KEYS,
        "start_t",
        "purchases",
        "revenue",
        F.when(host.eqNullSafe(url_host(F.col("first.current_url"))), None).otherwise(host).alias("source"),
        chunk_of(F.col("start_t")).alias("_chunk"),
    )
    scanned = scan_visits(visits, order=["_chunk", "start_t", "sessionid"], prior_last=["source"])
    both = F.array(
        F.struct("source", F.lit(1).alias("sessions"), F.lit(0).alias("purchases"), F.lit(0.0).alias("revenue")),
        F.struct(F.coalesce("source", "last_source").alias("source"), F.lit(0).alias("sessions"), "purchases", "revenue"),
    )
    rows = scanned.select(F.inline(both)).where("sessions > 0 or purchases > 0")
    return rows.groupBy("source").agg(
        F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )


# Reference SQL (DuckDB), with one window over all visits of a user.
TRAFFIC_SOURCE_ATTRIBUTION_SQL = ORDERED_EVENTS_SQL + r""",
v AS (
  SELECT userid, sessionid, any_value(session_seq) AS session_seq,
    nullif(lower(regexp_extract(any_value(referrer_url) FILTER (WHERE pos = 1), '://([^/?#]*)', 1)), '') AS came_from,
    nullif(lower(regexp_extract(any_value(current_url) FILTER (WHERE pos = 1), '://([^/?#]*)', 1)), '') AS own,
    count(*) FILTER (WHERE is_buy) AS purchases, coalesce(sum(amt) FILTER (WHERE is_buy), 0) AS revenue
  FROM o GROUP BY userid, sessionid
),
s AS (SELECT *, CASE WHEN came_from IS DISTINCT FROM own THEN came_from END AS source FROM v),
c AS (SELECT *, last_value(source IGNORE NULLS) OVER (PARTITION BY userid ORDER BY session_seq) AS credit FROM s)
SELECT source, sum(sessions) AS sessions, sum(purchases) AS purchases, sum(revenue) AS revenue FROM (
  SELECT source, 1 AS sessions, 0 AS purchases, 0 AS revenue FROM c
  UNION ALL SELECT credit, 0, purchases, revenue FROM c WHERE purchases > 0
) GROUP BY source
"""
