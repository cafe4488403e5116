"""History order of a user's events: visits numbered by start, events by time.

A visit (session) is the events sharing (userid, sessionid), "" included.
Per user, visits get ``session_seq`` 1, 2, ... by (start, sessionid); events
get ``event_seq`` 1, 2, ... over the whole history by (session_seq, date,
event_id), so all events of a visit precede the next visit's even when
visits overlap in time. With ``session_order="session_id"`` visits are numbered
by their id alone, for logs whose ids sort by time.

The plan shuffles the event table once, by (userid, sessionid). Numbering
visits is a window over the much smaller visit table, and ``event_seq`` is
the pages of earlier visits plus the in-visit position; the visit table is
joined back on the event table's own partitioning key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.operators.scan import chunk_of, chunk_of_id, scan_visits
from clickfeatures.operators.windows import SESSION_KEYS
from clickfeatures.sources.clickstream import EVENTS_SQL


def sessionize(events: DataFrame) -> DataFrame:
    """Events with ``t`` (epoch microseconds) and ``pos`` (1-based place in the visit)."""
    in_visit = Window.partitionBy(*SESSION_KEYS).orderBy("t", "event_id")
    return events.withColumn("t", F.unix_micros("date")).withColumn(
        "pos", F.row_number().over(in_visit).cast("long")
    )


SESSION_ORDERS = {"start": ["start_t", "sessionid"], "session_id": ["sessionid"]}


def visit_order(sessionized: DataFrame, session_order: str = "start") -> DataFrame:
    """One row per visit: start, page count, ``session_seq`` and pages of earlier visits.

    Numbering is a scan over each user's visits split into chunks
    (``scan.scan_visits``), so a heavy user is numbered by many tasks.
    """
    visits = sessionized.groupBy(*SESSION_KEYS).agg(F.min("t").alias("start_t"), F.count(F.lit(1)).alias("pages"))
    chunk = chunk_of(F.col("start_t")) if session_order == "start" else chunk_of_id(sessionized, "sessionid")
    return number_visits(visits, chunk, SESSION_ORDERS[session_order])


def number_visits(visits: DataFrame, chunk: Column, order: list[str]) -> DataFrame:
    """Visits with ``session_seq`` and ``pages_before``, by ``order``, which must not contradict ``chunk``."""
    numbered = visits.withColumn("_chunk", chunk).withColumn("_one", F.lit(1).cast("long"))
    return scan_visits(numbered, order=["_chunk", *order], prior_sums=["_one", "pages"]).select(
        *visits.columns,
        (F.col("before__one") + 1).cast("long").alias("session_seq"),
        F.col("before_pages").cast("long").alias("pages_before"),
    )


def partition_by_visit(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition events by visit into a fixed number of partitions.

    The count is explicit (default ``spark.sql.shuffle.partitions``) so that
    side tables can be partitioned identically and joined or unioned with
    the events without moving them again.
    """
    if partitions is None:
        partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(partitions, *SESSION_KEYS)


def visit_events(events: DataFrame, dedupe: bool = False) -> DataFrame:
    """Events with t, pos and start_t: all that features of a single visit need.

    One shuffle by visit and no history of the user, so a query reads and
    moves only the columns that it uses.
    """
    events = events.repartition(*SESSION_KEYS)
    if dedupe:
        events = events.dropDuplicates([*SESSION_KEYS, "event_id"])
    return sessionize(events).withColumn("start_t", F.min("t").over(Window.partitionBy(*SESSION_KEYS)))


def order_events(events: DataFrame, dedupe: bool = False, partitions: int | None = None,
                 session_order: str = "start") -> DataFrame:
    """Events with t, pos, session_seq, start_t and event_seq.

    With ``dedupe`` the input may hold repeated copies of an event (same
    event_id, identical rows); they are removed after the visit shuffle,
    inside each partition, which saves a separate shuffle by event_id.
    """
    events = partition_by_visit(events, partitions)
    if dedupe:
        events = events.dropDuplicates([*SESSION_KEYS, "event_id"])
    s = sessionize(events)
    v = visit_order(s, session_order).select(*SESSION_KEYS, "session_seq", "start_t", "pages_before")
    return (
        s.join(v, SESSION_KEYS)
        .withColumn("event_seq", F.col("pages_before") + F.col("pos"))
        .drop("pages_before")
    )


def order_user_sessions(events: DataFrame, dedupe: bool = False) -> DataFrame:
    """The ordering table: event_id, userid, sessionid, session_seq, event_seq, session_start."""
    return order_events(events, dedupe=dedupe).select(
        "event_id",
        "userid",
        "sessionid",
        "session_seq",
        "event_seq",
        F.timestamp_micros("start_t").alias("session_start"),
    )


# Reference SQL (DuckDB): the ordered events ``o`` with pos, session_seq,
# start_t and event_seq, written with plain user-level windows.
ORDERED_EVENTS_SQL = EVENTS_SQL + """,
sess AS (SELECT userid, sessionid, min(t) AS start_t FROM ev GROUP BY userid, sessionid),
sseq AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY start_t, sessionid) AS session_seq FROM sess),
o AS (
  SELECT ev.*, s.session_seq, s.start_t,
         row_number() OVER (PARTITION BY ev.userid ORDER BY s.session_seq, ev.t, ev.event_id) AS event_seq,
         row_number() OVER (PARTITION BY ev.userid, ev.sessionid ORDER BY ev.t, ev.event_id) AS pos,
         coalesce(cart_amount, 0) AS amt, coalesce(product_price, 0) AS price,
         coalesce(page_type = 'productDetail', false) AS is_view,
         coalesce(page_type = 'cart', false) AS is_cart,
         coalesce(page_type = 'success', false) AS is_buy,
         CASE WHEN product_id IS NULL THEN 0 ELSE len(product_id) END AS n_items
  FROM ev JOIN sseq s USING (userid, sessionid)
)
"""

ORDER_USER_SESSIONS_SQL = ORDERED_EVENTS_SQL + """
SELECT event_id, userid, sessionid, session_seq, event_seq, make_timestamp(start_t) AS session_start FROM o
"""
