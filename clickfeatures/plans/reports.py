"""Reports over the event table: visits, purchases, funnel, products, search,
traffic, cohorts and data-quality checks.

Distinct counts are computed by aggregating to the finer grain first (for
example visit-day, then day), so every shuffle carries pre-aggregated rows
and a heavy user or product collapses map-side instead of landing in one
task. Top-k outputs rank pre-aggregated counts, never raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.functions.columns import (
    MICROS_PER_DAY,
    amount,
    cart_items,
    is_cart,
    is_purchase,
    is_view,
    seconds_between,
    utc_day,
    utc_hour,
    utc_weekday,
)
from clickfeatures.functions.timeparse import parse_event_time
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL
from clickfeatures.schema import PAGE_TYPE_CODES
from clickfeatures.sources.clickstream import EVENTS_SQL


def _t() -> Column:
    return F.unix_micros("date")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def session_summary(events: DataFrame) -> DataFrame:
    """One row per visit: timing, size, page mix, purchases and revenue.

    An aggregate at visit grain straight from the events (partial
    aggregation applies), then a window over each user's visits to number them.
    """
    order = F.struct(_t(), F.col("event_id"))
    visits = events.groupBy("userid", "sessionid").agg(
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count(F.lit(1)).alias("pages"),
        _count_if(is_view()).alias("views"),
        _count_if(is_cart()).alias("cart_events"),
        _count_if(is_purchase()).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase(), amount())), F.lit(0.0)).alias("revenue"),
        F.min_by("page_type", order).alias("first_page_type"),
        F.max_by("page_type", order).alias("last_page_type"),
    )
    by_start = Window.partitionBy("userid").orderBy("start", "sessionid")
    return visits.withColumn("session_seq", F.row_number().over(by_start).cast("long")).select(
        "userid", "sessionid", "session_seq", "start", "end", "pages", "views", "cart_events", "purchases",
        "revenue", "first_page_type", "last_page_type",
    )


def purchase_history(ordered: DataFrame) -> DataFrame:
    """One row per purchase with its place in the user's history, value, gap and effort."""
    from clickfeatures.operators.purchases import purchases

    return purchases(ordered).select(
        "event_id", "userid", "purchase_seq", "date", "session_seq", "value", "gap_seconds",
        "duration_seconds", "sessions_since", "pages_since",
    )


def user_purchase_profile(events: DataFrame, as_of: dt.datetime | str = "2026-06-01 00:00:00") -> DataFrame:
    """Per user recency, frequency and money as of ``as_of`` (UTC), with activity counts."""
    as_of_us = F.unix_micros(parse_event_time(F.lit(str(as_of))))
    per_visit = events.groupBy("userid", "sessionid").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(is_purchase()).alias("purchases"),
        F.sum(F.when(is_purchase(), amount())).alias("revenue"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.max(F.when(is_purchase(), F.col("date"))).alias("last_purchase"),
    )
    return (
        per_visit.groupBy("userid")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("last_purchase").alias("last_purchase"),
        )
        .withColumn(
            "recency_days",
            (as_of_us - F.unix_micros("last_purchase")).cast("double") / F.lit(float(MICROS_PER_DAY)),
        )
        .select("userid", F.col("sessions").cast("long"), F.col("events").cast("long"),
                F.col("purchases").cast("long"), "revenue", "first_seen", "last_seen", "last_purchase",
                "recency_days")
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day: events, users, visits, views, cart events, purchases, revenue, buying visits."""
    per_visit_day = events.groupBy(utc_day(_t()).alias("day"), "userid", "sessionid").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(is_view()).alias("views"),
        _count_if(is_cart()).alias("cart_events"),
        _count_if(is_purchase()).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase(), amount())), F.lit(0.0)).alias("revenue"),
    )
    per_user_day = per_visit_day.groupBy("day", "userid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").alias("events"),
        F.sum("views").alias("views"),
        F.sum("cart_events").alias("cart_events"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        _count_if(F.col("purchases") > 0).alias("buying_sessions"),
    )
    return per_user_day.groupBy("day").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("users"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("views").cast("long").alias("views"),
        F.sum("cart_events").cast("long").alias("cart_events"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.sum("buying_sessions").cast("long").alias("buying_sessions"),
    )


def landing_page_conversion(sessions: DataFrame) -> DataFrame:
    """Share of visits that buy, by the page type the visit started on (null is a group)."""
    return (
        sessions.groupBy("first_page_type")
        .agg(F.count(F.lit(1)).alias("sessions"), _count_if(F.col("purchases") > 0).alias("buying_sessions"))
        .withColumn("conversion_rate", F.col("buying_sessions") / F.col("sessions"))
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Visits with a cart event and no purchase, with their latest cart's time, amount and size."""
    order = F.struct(_t(), F.col("event_id"))
    visits = events.groupBy("userid", "sessionid").agg(
        _count_if(is_cart()).alias("cart_events"),
        _count_if(is_purchase()).alias("purchases"),
        F.max_by(
            F.struct(F.col("date").alias("t"), amount().alias("a"), cart_items().alias("n")),
            F.when(is_cart(), order),
        ).alias("last_cart"),
    )
    return visits.filter((F.col("cart_events") > 0) & (F.col("purchases") == 0)).select(
        "userid", "sessionid", "cart_events",
        F.col("last_cart.t").alias("last_cart_time"),
        F.col("last_cart.a").alias("last_cart_amount"),
        F.col("last_cart.n").cast("long").alias("last_cart_items"),
    )


def product_engagement(events: DataFrame) -> DataFrame:
    """Per product id: views, viewers, cart events, carting users and mean shown price of views."""
    entries = events.filter((is_view() | is_cart()) & F.col("product_id").isNotNull()).select(
        "userid", is_view().alias("v"), F.col("product_price"),
        F.explode(F.array_distinct("product_id")).alias("product_id"),
    ).filter(F.col("product_id").isNotNull())
    per_user = entries.groupBy("product_id", "userid").agg(
        _count_if(F.col("v")).alias("views"),
        _count_if(~F.col("v")).alias("cart_events"),
        F.sum(F.when(F.col("v"), F.col("product_price"))).alias("price_sum"),
        F.count(F.when(F.col("v"), F.col("product_price"))).alias("price_n"),
    )
    return per_user.groupBy("product_id").agg(
        F.sum("views").cast("long").alias("views"),
        _count_if(F.col("views") > 0).alias("viewers"),
        F.sum("cart_events").cast("long").alias("cart_events"),
        _count_if(F.col("cart_events") > 0).alias("carting_users"),
        (F.sum("price_sum") / F.sum("price_n")).alias("avg_view_price"),
    )


def top_products_per_category(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products of each category (ties by product id)."""
    views = events.filter(
        is_view() & F.col("product_category").isNotNull() & F.col("product_id").isNotNull()
        & (F.size("product_id") > 0)
    ).select("product_category", F.col("product_id")[0].alias("product_id"))
    counts = views.groupBy("product_category", "product_id").agg(F.count(F.lit(1)).alias("views"))
    rank = Window.partitionBy("product_category").orderBy(F.col("views").desc(), F.col("product_id"))
    return (
        counts.withColumn("rank", F.row_number().over(rank).cast("long"))
        .filter(F.col("rank") <= k)
        .select("product_category", "rank", "product_id", "views")
    )


def normalize_search_term(text: Column) -> Column:
    """Trim, collapse inner white space, lower-case with the locale-independent Unicode mapping."""
    squeezed = F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.lower(squeezed)


def search_term_counts(events: DataFrame) -> DataFrame:
    terms = events.filter(F.col("search_words").isNotNull()).select(
        "userid", normalize_search_term(F.col("search_words")).alias("term")
    ).filter(F.col("term") != "")
    per_user = terms.groupBy("term", "userid").agg(F.count(F.lit(1)).alias("events"))
    return per_user.groupBy("term").agg(
        F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("users")
    )


def hourly_weekday_traffic(events: DataFrame) -> DataFrame:
    per_visit = events.groupBy(
        utc_weekday(_t()).alias("weekday"), utc_hour(_t()).alias("hour"), "userid", "sessionid"
    ).agg(F.count(F.lit(1)).alias("events"), _count_if(is_purchase()).alias("purchases"))
    return per_visit.groupBy("weekday", "hour").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchases").cast("long").alias("purchases"),
    )


def _week_start(micros: Column) -> Column:
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((day - utc_weekday(micros)).cast("int"))


def repeat_purchase_cohorts(events: DataFrame) -> DataFrame:
    """Of the users who first bought in a week, how many buy in each later week."""
    buys = events.filter(is_purchase()).select("userid", _week_start(_t()).alias("week"))
    user_weeks = buys.groupBy("userid", "week").agg(F.count(F.lit(1)).alias("_n"))
    first = user_weeks.groupBy("userid").agg(F.min("week").alias("cohort_week"))
    per = (
        user_weeks.join(first, "userid")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("long"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        per.join(sizes, "cohort_week")
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
        .select("cohort_week", "week_offset", "users", "cohort_size", "retention")
    )


def label_prevalence(labelled: DataFrame) -> DataFrame:
    """Daily share of positive labels over events carrying t and the four labels."""
    def rate(c):
        return F.avg(F.col(c).cast("double"))

    return labelled.groupBy(utc_day(F.col("t")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        rate("label_success_current_session").alias("session_label_rate"),
        rate("label_success_7_day").alias("label_7_rate"),
        rate("label_success_14_day").alias("label_14_rate"),
        rate("label_success_30_day").alias("label_30_rate"),
    )


def input_quality_report(raw: DataFrame) -> DataFrame:
    """Null and empty counts of every raw column, plus unreadable times, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    names = raw.columns
    for name in names:
        c = F.col(f"`{name}`")
        kind = raw.schema[name].dataType.simpleString()
        aggs.append(_count_if(c.isNull()).alias(f"n::{name}"))
        if kind == "string":
            empty = _count_if(c == F.lit(""))
        elif kind.startswith("array"):
            empty = _count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("long")
        aggs.append(empty.alias(f"e::{name}"))
    date = F.col(f"`{names[0]}`")
    aggs.append(_count_if(date.isNotNull() & parse_event_time(date).isNull()).alias("unreadable"))
    one = raw.agg(*aggs)
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"`n::{n}`").alias("nulls"), F.col(f"`e::{n}`").alias("empty_strings"))
        for n in names
    ]
    rows.append(F.struct(F.lit(f"{names[0]}:unreadable").alias("column_name"), F.col("unreadable").alias("nulls"),
                         F.lit(0).cast("long").alias("empty_strings")))
    return one.select("rows", F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", "rows", "r.nulls", "r.empty_strings"
    )


def page_type_audit(events: DataFrame) -> DataFrame:
    known = list(PAGE_TYPE_CODES)
    return events.groupBy("page_type").agg(F.count(F.lit(1)).alias("events")).withColumn(
        "known", F.coalesce(F.col("page_type").isin(known), F.lit(False))
    )


def overlapping_sessions(sessions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of a user's visits where the later one starts before the earlier one ends.

    An equi-join on (userid, time bucket): each visit is listed under every
    bucket its span touches, each visit's start under one bucket, so only
    visits alive at the other's start are compared; no all-pairs product
    within a user.
    """
    b = F.lit(bucket_seconds * 1_000_000)
    s = sessions.select(
        "userid", "sessionid", "session_seq", F.unix_micros("start").alias("st"), F.unix_micros("end").alias("en")
    )
    spans = s.select(
        "userid", F.col("sessionid").alias("first_session"), F.col("session_seq").alias("q"),
        F.col("en").alias("q_end"),
        F.explode(F.sequence(F.floor(F.col("st") / b), F.floor(F.col("en") / b))).alias("bucket"),
    )
    starts = s.select(
        "userid", F.col("sessionid").alias("second_session"), F.col("session_seq").alias("r"),
        F.col("st").alias("r_start"), F.col("en").alias("r_end"), F.floor(F.col("st") / b).alias("bucket"),
    )
    pairs = spans.join(starts, ["userid", "bucket"]).filter(
        (F.col("q") < F.col("r")) & (F.col("r_start") < F.col("q_end"))
    )
    return pairs.select(
        "userid", "first_session", "second_session",
        seconds_between(F.least("q_end", "r_end"), F.col("r_start")).alias("overlap_seconds"),
    )


def top_users_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The k users with most events and their share of all events (total as a scalar subquery)."""
    total = events.select(F.count(F.lit(1))).scalar()
    counts = events.groupBy("userid").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("userid")).limit(k)
    rank = Window.orderBy(F.col("events").desc(), F.col("userid"))
    return top.select(
        F.row_number().over(rank).cast("long").alias("rank"), "userid", "events",
        (F.col("events") / total).alias("share"),
    )


def late_arrival_report(events: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    delay = seconds_between(F.unix_micros("received_at"), _t())
    return events.groupBy(utc_day(_t()).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(delay > F.lit(float(threshold_seconds))).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
    )


# Reference SQL (DuckDB) for the reports.
_SESSIONS_SQL = """,
ss AS (
  SELECT userid, sessionid, min(date) AS start, max(date) AS "end", count(*) AS pages,
    count(*) FILTER (WHERE page_type = 'productDetail') AS views, count(*) FILTER (WHERE page_type = 'cart') AS cart_events,
    count(*) FILTER (WHERE page_type = 'success') AS purchases,
    coalesce(sum(coalesce(cart_amount, 0)) FILTER (WHERE page_type = 'success'), 0) AS revenue,
    arg_min_null(page_type, (t, event_id)) AS first_page_type, arg_max_null(page_type, (t, event_id)) AS last_page_type
  FROM ev GROUP BY userid, sessionid
),
sn AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY start, sessionid) AS session_seq FROM ss)
"""

SESSION_SUMMARY_SQL = EVENTS_SQL + _SESSIONS_SQL + """
SELECT userid, sessionid, CAST(session_seq AS BIGINT) AS session_seq, start, "end", pages, views, cart_events,
  purchases, revenue, first_page_type, last_page_type FROM sn
"""

LANDING_PAGE_CONVERSION_SQL = EVENTS_SQL + _SESSIONS_SQL + """
SELECT first_page_type, count(*) AS sessions, count(*) FILTER (WHERE purchases > 0) AS buying_sessions,
  count(*) FILTER (WHERE purchases > 0) / count(*) AS conversion_rate FROM sn GROUP BY first_page_type
"""

PURCHASE_HISTORY_SQL = ORDERED_EVENTS_SQL + """
SELECT event_id, userid, CAST(row_number() OVER w AS BIGINT) AS purchase_seq, date, session_seq, amt AS value,
  (t - lag(t) OVER w) / 1e6 AS gap_seconds, (t - start_t) / 1e6 AS duration_seconds,
  CAST(session_seq - coalesce(lag(session_seq) OVER w, 0) AS BIGINT) AS sessions_since,
  CAST(event_seq - coalesce(lag(event_seq) OVER w, 0) AS BIGINT) AS pages_since
FROM o WHERE is_buy WINDOW w AS (PARTITION BY userid ORDER BY event_seq)
"""

USER_PURCHASE_PROFILE_SQL = EVENTS_SQL + """
SELECT userid, count(DISTINCT sessionid) AS sessions, count(*) AS events,
  count(*) FILTER (WHERE page_type = 'success') AS purchases,
  coalesce(sum(coalesce(cart_amount, 0)) FILTER (WHERE page_type = 'success'), 0) AS revenue,
  min(date) AS first_seen, max(date) AS last_seen, max(date) FILTER (WHERE page_type = 'success') AS last_purchase,
  (epoch_us(TIMESTAMP '2026-06-01 00:00:00') - epoch_us(max(date) FILTER (WHERE page_type = 'success'))) / 86400e6
    AS recency_days
FROM ev GROUP BY userid
"""

DAILY_FUNNEL_SQL = EVENTS_SQL + """
SELECT CAST(date AS DATE) AS day, count(*) AS events, count(DISTINCT userid) AS users,
  count(DISTINCT (userid, sessionid)) AS sessions,
  count(*) FILTER (WHERE page_type = 'productDetail') AS views, count(*) FILTER (WHERE page_type = 'cart') AS cart_events,
  count(*) FILTER (WHERE page_type = 'success') AS purchases,
  coalesce(sum(coalesce(cart_amount, 0)) FILTER (WHERE page_type = 'success'), 0) AS revenue,
  count(DISTINCT (userid, sessionid)) FILTER (WHERE page_type = 'success') AS buying_sessions
FROM ev GROUP BY 1
"""

CART_ABANDONMENT_SQL = EVENTS_SQL + """
SELECT userid, sessionid, count(*) FILTER (WHERE page_type = 'cart') AS cart_events,
  arg_max(date, (t, event_id)) FILTER (WHERE page_type = 'cart') AS last_cart_time,
  arg_max(coalesce(cart_amount, 0), (t, event_id)) FILTER (WHERE page_type = 'cart') AS last_cart_amount,
  CAST(arg_max(CASE WHEN product_id IS NULL THEN 0 ELSE len(product_id) END, (t, event_id))
       FILTER (WHERE page_type = 'cart') AS BIGINT) AS last_cart_items
FROM ev GROUP BY userid, sessionid
HAVING count(*) FILTER (WHERE page_type = 'cart') > 0 AND count(*) FILTER (WHERE page_type = 'success') = 0
"""

PRODUCT_ENGAGEMENT_SQL = EVENTS_SQL + """
, e AS (SELECT event_id, userid, page_type, product_price, unnest(list_distinct(product_id)) AS pid FROM ev
        WHERE page_type IN ('productDetail', 'cart') AND product_id IS NOT NULL)
SELECT pid AS product_id, count(*) FILTER (WHERE page_type = 'productDetail') AS views,
  count(DISTINCT userid) FILTER (WHERE page_type = 'productDetail') AS viewers,
  count(*) FILTER (WHERE page_type = 'cart') AS cart_events,
  count(DISTINCT userid) FILTER (WHERE page_type = 'cart') AS carting_users,
  avg(product_price) FILTER (WHERE page_type = 'productDetail') AS avg_view_price
FROM e WHERE pid IS NOT NULL GROUP BY pid
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = EVENTS_SQL + """
, c AS (SELECT product_category, product_id[1] AS pid, count(*) AS views FROM ev
        WHERE page_type = 'productDetail' AND product_category IS NOT NULL AND len(product_id) > 0
        GROUP BY 1, 2)
SELECT product_category, rank, product_id, views FROM (
  SELECT product_category, CAST(row_number() OVER (PARTITION BY product_category ORDER BY views DESC, pid) AS BIGINT)
    AS rank, pid AS product_id, views FROM c) WHERE rank <= 10
"""

HOURLY_WEEKDAY_TRAFFIC_SQL = EVENTS_SQL + """
SELECT CAST(isodow(date) - 1 AS BIGINT) AS weekday, CAST(hour(date) AS BIGINT) AS hour, count(*) AS events,
  count(DISTINCT (userid, sessionid)) AS sessions, count(*) FILTER (WHERE page_type = 'success') AS purchases
FROM ev GROUP BY 1, 2
"""

REPEAT_PURCHASE_COHORTS_SQL = EVENTS_SQL + """
, b AS (SELECT userid, date_trunc('week', date) AS wk FROM ev WHERE page_type = 'success'),
f AS (SELECT userid, min(wk) AS cohort_week FROM b GROUP BY userid),
uw AS (SELECT DISTINCT b.userid, f.cohort_week, CAST(date_diff('day', f.cohort_week, b.wk) / 7 AS BIGINT) AS week_offset
       FROM b JOIN f USING (userid)),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(uw.cohort_week AS DATE) AS cohort_week, week_offset, count(*) AS users, any_value(cohort_size) AS cohort_size,
  count(*) / any_value(cohort_size) AS retention
FROM uw JOIN sz USING (cohort_week) GROUP BY 1, 2
"""

PAGE_TYPE_AUDIT_SQL = EVENTS_SQL + """
SELECT page_type, count(*) AS events,
  coalesce(page_type IN ('main', 'category', 'productDetail', 'cart', 'success', 'register', 'other'), false) AS known
FROM ev GROUP BY page_type
"""

OVERLAPPING_SESSIONS_SQL = EVENTS_SQL + _SESSIONS_SQL + """
SELECT a.userid, a.sessionid AS first_session, b.sessionid AS second_session,
  (epoch_us(least(a."end", b."end")) - epoch_us(b.start)) / 1e6 AS overlap_seconds
FROM sn a JOIN sn b ON a.userid = b.userid AND a.session_seq < b.session_seq AND b.start < a."end"
"""

TOP_USERS_BY_EVENTS_SQL = EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, userid) AS BIGINT) AS rank, userid, events,
  events / (SELECT count(*) FROM ev) AS share
FROM (SELECT userid, count(*) AS events FROM ev GROUP BY userid) ORDER BY events DESC, userid LIMIT 20
"""

LATE_ARRIVAL_REPORT_SQL = EVENTS_SQL + """
SELECT CAST(date AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE (epoch_us(received_at) - t) / 1e6 > 3600) AS late_events,
  max((epoch_us(received_at) - t) / 1e6) AS max_delay_seconds
FROM ev GROUP BY 1
"""

INPUT_QUALITY_REPORT_SQL = EVENTS_SQL.replace("ev AS (", "unused AS (") + """
  SELECT 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls, CAST(count(*) FILTER (WHERE date = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'referrer_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE referrer_url IS NULL) AS nulls, CAST(count(*) FILTER (WHERE referrer_url = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'current_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE current_url IS NULL) AS nulls, CAST(count(*) FILTER (WHERE current_url = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'page_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE page_type IS NULL) AS nulls, CAST(count(*) FILTER (WHERE page_type = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'product_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_price IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'cart_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cart_amount IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'userid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE userid IS NULL) AS nulls, CAST(count(*) FILTER (WHERE userid = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'sessionid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sessionid IS NULL) AS nulls, CAST(count(*) FILTER (WHERE sessionid = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'search_words' AS column_name, count(*) AS rows, count(*) FILTER (WHERE search_words IS NULL) AS nulls, CAST(count(*) FILTER (WHERE search_words = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'old_product_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE old_product_price IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'product_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_category IS NULL) AS nulls, CAST(count(*) FILTER (WHERE product_category = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'page_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE page_category IS NULL) AS nulls, CAST(count(*) FILTER (WHERE page_category = '') AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE len(product_id) = 0) AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'event_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE event_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE received_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty_strings FROM parsed
UNION ALL
  SELECT 'date:unreadable', count(*), count(*) FILTER (WHERE date IS NOT NULL AND ts IS NULL), CAST(0 AS BIGINT) FROM parsed
"""

SEARCH_TERM_COUNTS_SQL = EVENTS_SQL + r"""
, x AS (SELECT userid, lower(replace(regexp_replace(regexp_replace(search_words, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
         '[\s\p{Z}]+', ' ', 'g'), 'İ', 'i' || chr(775))) AS term FROM ev WHERE search_words IS NOT NULL)
SELECT term, count(*) AS events, count(DISTINCT userid) AS users FROM x WHERE term <> '' GROUP BY term
"""

LABEL_PREVALENCE_SQL = ORDERED_EVENTS_SQL + """
, fb AS (SELECT userid, session_seq, arg_min(t, event_id) AS first_buy FROM o WHERE is_buy GROUP BY userid, session_seq),
lab AS (
  SELECT o.event_id, o.date,
    max(CASE WHEN is_buy THEN 1 ELSE 0 END) OVER (PARTITION BY o.userid, o.sessionid) AS ls,
    (SELECT arg_min(fb.first_buy, fb.session_seq) FROM fb WHERE fb.userid = o.userid AND fb.session_seq > o.session_seq)
      - o.t AS gap
  FROM o
)
SELECT CAST(date AS DATE) AS day, count(*) AS events, avg(ls) AS session_label_rate,
  avg(CASE WHEN gap < 7 * 86400000000 THEN 1 ELSE 0 END) AS label_7_rate,
  avg(CASE WHEN gap < 14 * 86400000000 THEN 1 ELSE 0 END) AS label_14_rate,
  avg(CASE WHEN gap < 30 * 86400000000 THEN 1 ELSE 0 END) AS label_30_rate
FROM lab GROUP BY 1
"""
