"""Reading and ingesting the raw page-view log.

The source delivers 13 columns in a fixed positional layout; the names it
carries are not trusted, so columns are bound by position. The main log adds
``event_id`` and ``received_at`` at ingestion.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.functions.timeparse import parse_event_time, time_reject_reason
from clickfeatures.schema import EVENT_COLUMNS, INGEST_COLUMNS, SOURCE_COLUMNS


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (file or directory)."""
    return spark.read.parquet(path)


def bind_columns(raw: DataFrame) -> DataFrame:
    """Name the first 13 columns by position; keep the ingestion columns by name."""
    names = raw.columns
    if len(names) < len(SOURCE_COLUMNS):
        raise ValueError(f"expected at least {len(SOURCE_COLUMNS)} columns, got {len(names)}")
    cols = [F.col(f"`{names[i]}`").alias(SOURCE_COLUMNS[i]) for i in range(len(SOURCE_COLUMNS))]
    rest = [F.col(c) for c in INGEST_COLUMNS if c in names[len(SOURCE_COLUMNS):]]
    return raw.select(*cols, *rest)


class Ingested(NamedTuple):
    events: DataFrame
    rejects: DataFrame


def _clean_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("userid", F.coalesce("userid", F.lit(""))).withColumn(
        "sessionid", F.coalesce("sessionid", F.lit(""))
    )


def keep_earliest_copy(df: DataFrame) -> DataFrame:
    """One row per event_id: the copy received first.

    A hash aggregate with partial aggregation, so a heavily repeated id is
    reduced on the map side before the shuffle.
    """
    cols = df.columns
    return (
        df.groupBy("event_id")
        .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def ingest(raw: DataFrame, keep: str = "any", dedup: bool = True) -> Ingested:
    """The event table and its quarantine.

    events: one row per event_id whose date reads as a time, date parsed to
    UTC, null user and session ids turned into "" (nothing else changed).
    rejects: one row per event_id whose date is null ('missing') or no time
    ('unreadable'), with the raw text.

    Copies sharing an event_id are identical, so with ``keep="any"`` one is
    kept; the de-duplication is a hash aggregate on event_id with map-side
    partial aggregation, so heavily repeated ids collapse before the
    shuffle. ``keep="earliest"`` keeps the first-received copy, for
    deliveries whose re-sent copies differ in ``received_at``. With
    ``dedup=False`` copies are left for a later step that already shuffles
    by visit (see ``ordering.order_events``).
    """
    bound = bind_columns(raw).withColumn("_ts", parse_event_time("date"))
    events = (
        _clean_ids(bound.filter(F.col("_ts").isNotNull()))
        .withColumn("date", F.col("_ts"))
        .select(*EVENT_COLUMNS)
    )
    if dedup:
        events = keep_earliest_copy(events) if keep == "earliest" else events.dropDuplicates(["event_id"])
    rejects = (
        bound.filter(F.col("_ts").isNull())
        .select(
            "event_id",
            F.col("date"),
            "userid",
            "sessionid",
            "received_at",
            time_reject_reason("date").alias("reason"),
        )
        .dropDuplicates(["event_id"])
    )
    return Ingested(events, rejects)


def normalize_event_time(raw: DataFrame) -> DataFrame:
    """One row per event_id: the raw time text and its UTC reading (null if none)."""
    bound = bind_columns(raw)
    return (
        bound.select("event_id", F.col("date").alias("date_text"))
        .dropDuplicates(["event_id"])
        .withColumn("date", parse_event_time("date_text"))
    )


def dedup_pageviews(raw: DataFrame) -> DataFrame:
    """The raw log with repeated copies removed and nothing else changed.

    Rows sharing an event_id are exact copies, so keeping one row per
    event_id is the same as a full-row distinct, at the cost of hashing one
    column instead of fifteen.
    """
    return raw.dropDuplicates(["event_id"]).select(*raw.columns)


# Reference SQL (DuckDB) for the event table, used by the tests: the same
# parsing rules written independently. Time offsets are applied as
# intervals, so the result does not depend on the database's time zone.
EVENTS_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              AND substr(date, 1, 4) <> '0000'
    THEN try_cast(replace(regexp_extract(date, '^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1), 'T', ' ') AS TIMESTAMP)
         - CASE WHEN regexp_matches(date, '[+-]\d{2}:\d{2}$')
                THEN (CASE WHEN substr(date, -6, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(date, -5, 2) AS INTEGER) * 60 + CAST(substr(date, -2, 2) AS INTEGER))
                     * INTERVAL 1 MINUTE
                ELSE INTERVAL 0 MINUTE END
    END AS ts
  FROM pageviews
),
ev AS (
  SELECT event_id, ts AS date, referrer_url, current_url, page_type, product_price, cart_amount,
         coalesce(userid, '') AS userid, coalesce(sessionid, '') AS sessionid, search_words,
         old_product_price, product_category, page_category, product_id, received_at,
         epoch_us(ts) AS t
  FROM parsed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
"""

EVENTS_TABLE_SQL = EVENTS_SQL + """
SELECT event_id, date, referrer_url, current_url, page_type, product_price, cart_amount, userid,
       sessionid, search_words, old_product_price, product_category, page_category, product_id, received_at
FROM ev
"""

EVENT_TIME_REJECTS_SQL = EVENTS_SQL.replace("ev AS (", "unused AS (") + """
SELECT event_id, any_value(date) AS date, any_value(userid) AS userid, any_value(sessionid) AS sessionid,
       any_value(received_at) AS received_at,
       CASE WHEN any_value(date) IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM parsed WHERE ts IS NULL GROUP BY event_id
"""

NORMALIZE_EVENT_TIME_SQL = EVENTS_SQL.replace("ev AS (", "unused AS (") + """
SELECT event_id, any_value(date) AS date_text, any_value(ts) AS date FROM parsed GROUP BY event_id
"""

DEDUP_PAGEVIEWS_SQL = "SELECT DISTINCT * FROM pageviews"
