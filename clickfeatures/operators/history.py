"""Features over a user's earlier visits.

``visit_facts`` aggregates the ordered events to one row per visit (no
shuffle: the events are already partitioned by visit). ``visit_history``
adds windows over each user's visits at that grain: previous-visit values
(``lag``), sums and means over earlier visits, and forward-looking values
computed in reverse order. ``with_visit_history`` joins it back on the
visit key. Event-level history values are then a prefix over earlier visits
plus a running value inside the current visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import (
    MICROS_PER_DAY,
    amount,
    is_cart,
    is_purchase,
    is_view,
    output_name,
    page_type_code,
    price,
    seconds_between,
    utc_hour,
    utc_weekday,
    view_discount,
)
from clickfeatures.operators.scan import chunk_of, chunk_of_visit, scan_visits
from clickfeatures.operators.session import prior_in_visit, with_amount_change
from clickfeatures.operators.windows import SESSION_KEYS, running, visit
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL
from clickfeatures.schema import COUNTED_PAGE_TYPES


def _count_if(cond):
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


#: Facts that every history needs.
_ALWAYS = ["session_seq", "start_t", "pages"]


def visit_facts(ordered: DataFrame, only: list[str] | None = None) -> DataFrame:
    """One row per visit with the aggregates the history features need, or ``only`` some of them."""
    ev = ordered if "_d" in ordered.columns else with_amount_change(ordered)
    view_pos = F.when(is_view(), F.col("pos"))
    buy_pos = F.when(is_purchase(), F.col("pos"))
    aggs = [
        F.max("session_seq").alias("session_seq"),
        F.min("t").alias("start_t"),
        F.max("t").alias("end_t"),
        F.count(F.lit(1)).alias("pages"),
        F.min_by(page_type_code(), F.col("pos")).alias("first_code"),
        F.max_by(page_type_code(), F.col("pos")).alias("last_code"),
        F.min_by(F.col("page_type"), F.col("pos")).alias("first_page_type"),
        F.max_by(F.col("page_type"), F.col("pos")).alias("last_page_type"),
        _count_if(is_view()).alias("views"),
        F.max(F.when(is_view(), price())).alias("view_max"),
        F.min(F.when(is_view(), price())).alias("view_min"),
        F.avg(F.when(is_view(), price())).alias("view_avg"),
        F.sum(F.when(is_view(), price())).alias("view_sum"),
        F.max_by(view_discount(), view_pos).alias("last_view_discount"),
        _count_if(is_cart()).alias("cart_events"),
        _count_if(is_cart() & (F.col("_d") > 0)).alias("cart_adds"),
        _count_if(is_cart() & (F.col("_dw") > 0)).alias("cart_adds_wrap"),
        _count_if(is_purchase()).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase(), amount())), F.lit(0.0)).alias("revenue"),
        F.min_by(F.col("t"), buy_pos).alias("first_buy_t"),
        F.max_by(F.col("t"), buy_pos).alias("last_buy_t"),
        F.max(F.when(is_purchase(), F.col("event_seq"))).alias("last_buy_event_seq"),
    ]
    aggs += [_count_if(F.col("page_type") == F.lit(n)).alias(f"n_{n}") for n in COUNTED_PAGE_TYPES]
    if only is not None:
        aggs = [a for a in aggs if output_name(a) in {*only, *_ALWAYS}]
    return ev.groupBy(*SESSION_KEYS).agg(*aggs)


_PREVIOUS = ["first_code", "last_code", "pages", "start_t", "end_t", "views", "view_max", "view_min",
             "view_avg", "view_sum", "last_view_discount"] + [f"n_{n}" for n in COUNTED_PAGE_TYPES]


def visit_history(facts: DataFrame) -> DataFrame:
    """Visit facts plus scans of those given over each user's visits (session grain, split into chunks)."""
    visits = facts.withColumn("_chunk", chunk_of_visit())
    if "purchases" in facts.columns:
        visits = visits.withColumn("buy_session", F.when(F.col("purchases") > 0, F.col("session_seq")))

    def given(*names: str) -> list[str]:
        return [name for name in names if name in visits.columns]

    sums = given("views", "purchases", "cart_adds", "cart_adds_wrap", "pages")
    last = given("last_buy_t", "buy_session", "last_buy_event_seq")
    first = given("first_buy_t")
    lags = given(*_PREVIOUS)
    scanned = scan_visits(
        visits, order=["_chunk", "session_seq"], lags=lags, prior_sums=sums, prior_last=last, later_first=first
    )
    earlier_visits = F.col("session_seq") - 1
    return scanned.select(
        *facts.columns,
        *[F.col(f"lag_{c}").alias(f"prev_{c}") for c in lags],
        *[F.col(f"before_{c}").alias(f"{c}_before") for c in sums if c != "pages"],
        *[
            F.when(earlier_visits > 0, F.col(f"before_{c}") / earlier_visits).alias(f"mean_{c}_before")
            for c in sums
            if c in ("pages", "purchases")
        ],
        *[F.col(f"last_{c}").alias({"buy_session": "last_buy_session_before"}.get(c, f"{c}_before")) for c in last],
        *[F.col("next_first_buy_t").alias("next_buy_t") for _ in first],
    )


def join_to_events(events: DataFrame, per_visit: DataFrame) -> DataFrame:
    """Join a visit-grain table onto events partitioned by visit.

    The visit table is the hash-join build side: it is shuffled to the
    events' partitioning and hashed per partition, while the events stay
    where they are, unsorted and never broadcast.
    """
    return events.join(per_visit.hint("shuffle_hash"), SESSION_KEYS)


def with_visit_history(ordered: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Join visit history columns onto the ordered events (on their partitioning key)."""
    history = visit_history(visit_facts(ordered)) if history is None else history
    keep = [c for c in history.columns if c not in ordered.columns or c in SESSION_KEYS]
    return join_to_events(ordered, history.select(*keep))


def prev_session_summary_columns() -> list[Column]:
    """Shape of the previous visit; -1 (page count 0) in the user's first visit."""
    first = F.col("prev_pages").isNull()
    gap = seconds_between(F.col("start_t"), F.col("prev_end_t"))

    def or_minus_one(c):
        return F.when(first, F.lit(-1)).otherwise(c)

    return [
        or_minus_one(F.col("prev_first_code")).cast("long").alias("last_first_page"),
        or_minus_one(F.col("prev_last_code")).cast("long").alias("last_last_page"),
        F.coalesce(F.col("prev_pages"), F.lit(0)).cast("long").alias("last_num_viewed_pages"),
        or_minus_one(utc_weekday(F.col("prev_start_t"))).cast("long").alias("last_weekday"),
        or_minus_one(utc_hour(F.col("prev_start_t"))).cast("long").alias("last_hour_of_day"),
        or_minus_one(seconds_between(F.col("prev_end_t"), F.col("prev_start_t")))
        .cast("double")
        .alias("last_session_length"),
        F.when(first | (gap == 0), F.lit(-1.0)).otherwise(gap).alias("last_time_since"),
    ]


def prev_session_page_counts_columns() -> list[Column]:
    return [
        F.coalesce(F.col(f"prev_n_{n}"), F.lit(0)).cast("long").alias(f"last_nb_of_{n}")
        for n in COUNTED_PAGE_TYPES
    ]


def prev_session_viewed_items_columns() -> list[Column]:
    pairs = [
        ("last_max_price_viewed_item", "prev_view_max"),
        ("last_min_price_viewed_item", "prev_view_min"),
        ("last_avg_price_viewed_item", "prev_view_avg"),
        ("last_total_price_viewed_item", "prev_view_sum"),
        ("last_discount_rate_viewed_item", "prev_last_view_discount"),
    ]
    return [F.coalesce(F.col("prev_views"), F.lit(0)).cast("long").alias("last_num_viewed_item")] + [
        F.coalesce(F.col(src), F.lit(0.0)).cast("double").alias(out) for out, src in pairs
    ]


def user_session_history_columns() -> list[Column]:
    return [
        (F.col("session_seq") - 1).cast("long").alias("num_user_sessions"),
        F.coalesce(F.col("mean_pages_before"), F.lit(-1.0)).cast("double").alias("mean_session_length"),
        F.coalesce(F.col("mean_purchases_before"), F.lit(-1.0)).cast("double").alias("mean_success_rate"),
    ]


def time_since_last_purchase_columns() -> list[Column]:
    """Seconds since the latest earlier purchase; -1 with none and in the first visit."""
    latest = F.coalesce(prior_in_visit(F.when(is_purchase(), F.col("t"))), F.col("last_buy_t_before"))
    return [
        F.when((F.col("session_seq") == 1) | latest.isNull(), F.lit(-1.0))
        .otherwise(seconds_between(F.col("t"), latest))
        .alias("time_since_last_purchase")
    ]


def activity_since_purchase_columns() -> list[Column]:
    """Visits begun and pages seen since the latest purchase strictly before the event."""
    in_visit = prior_in_visit(F.when(is_purchase(), F.col("event_seq")))
    p_session = F.when(in_visit.isNotNull(), F.col("session_seq")).otherwise(
        F.coalesce(F.col("last_buy_session_before"), F.lit(0))
    )
    p_event = F.coalesce(in_visit, F.col("last_buy_event_seq_before"), F.lit(0))
    return [
        (F.col("session_seq") - p_session).cast("long").alias("num_sessions_after_buy"),
        (F.col("event_seq") - p_event).cast("long").alias("num_pageview_after_buy"),
    ]


def conversion_rates_columns(cart_add_wraparound: bool = False) -> list[Column]:
    """Lifetime purchases and cart additions per product view; -1 with no views yet (needs ``_d``).

    With ``cart_add_wraparound`` a visit opening on a cart page is compared
    with the visit's last event, as the source job did.
    """
    w = running(visit())
    d, before = ("_dw", "cart_adds_wrap_before") if cart_add_wraparound else ("_d", "cart_adds_before")
    views = F.col("views_before") + _count_if(is_view()).over(w)
    buys = F.col("purchases_before") + _count_if(is_purchase()).over(w)
    adds = F.col(before) + _count_if(is_cart() & (F.col(d) > 0)).over(w)
    return [
        F.when(views > 0, buys / views).otherwise(F.lit(-1.0)).alias("buy_to_detail_rate"),
        F.when(views > 0, adds / views).otherwise(F.lit(-1.0)).alias("cartadd_to_detail_rate"),
    ]


def label_purchase_horizons_columns(days=(7, 14, 30)) -> list[Column]:
    """1 if the first purchase of the nearest later buying visit is under N days away."""
    return [
        F.when(
            F.col("next_buy_t").isNotNull()
            & ((F.col("next_buy_t") - F.col("t")) < F.lit(d * MICROS_PER_DAY)),
            F.lit(1),
        )
        .otherwise(F.lit(0))
        .cast("long")
        .alias(f"label_success_{d}_day")
        for d in days
    ]


def trailing_purchases(ordered: DataFrame, history: DataFrame, days=(7, 30)) -> DataFrame:
    """Per visit: count and value of earlier visits' purchases less than N days before its start.

    Exact without pairing visits with purchases. For a visit s starting at S:

    * purchases timed in (S - N days, S) all belong to earlier visits, since
      later visits start at or after S. Their count is C(< S) - C(<= S - N),
      with C a running count of the user's purchases by time, read at query
      points placed in one time-ordered stream with the purchases;
    * purchases of earlier visits timed at or after S (overlapping visits)
      count for every horizon. A purchase of visit q at time t counts for
      the visits q+1 .. r, r being the number of visits started by t (read
      from the same stream), applied as a difference array over visit numbers.

    All running counts are chunked scans (``scan.scan_visits``), so no task
    holds a whole heavy user.
    """
    day = F.lit(MICROS_PER_DAY)
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    starts = history.select(*SESSION_KEYS, "session_seq", F.col("start_t").alias("time"))

    def items(df, kind, h, is_buy, amt, is_start, q, time=F.col("time"), keys=True):
        return df.select(
            "userid",
            (F.col("sessionid") if keys else none_s).alias("sessionid"),
            time.alias("time"),
            F.lit(kind).alias("kind"),
            F.lit(h).alias("h"),
            is_buy.cast("long").alias("is_buy"),
            amt.cast("double").alias("amt"),
            F.lit(is_start).cast("long").alias("is_start"),
            q.cast("long").alias("q"),
        )

    buys = ordered.filter(is_purchase()).select("userid", "t", "session_seq", amount().alias("a"))
    parts = [
        items(starts, 0, 0, F.lit(0), F.lit(0.0), 1, none_l),
        items(buys, 1, 0, F.lit(1), F.col("a"), 0, F.col("session_seq"), time=F.col("t"), keys=False),
    ] + [
        items(starts, 2, d, F.lit(0), F.lit(0.0), 0, none_l, time=F.col("time") - F.lit(d) * day) for d in days
    ]
    stream = parts[0]
    for part in parts[1:]:
        stream = stream.unionByName(part)
    # At equal times: visit starts, then purchases, then horizon points.
    scanned = scan_visits(
        stream.withColumn("_chunk", chunk_of(F.col("time"))),
        order=["_chunk", "time", "kind"],
        prior_sums=["is_buy", "amt", "is_start"],
    )
    at_start = scanned.filter(F.col("kind") == 0).select(
        *SESSION_KEYS, F.col("before_is_buy").alias("_c"), F.col("before_amt").alias("_m")
    )
    per_visit = history.select(*SESSION_KEYS, "session_seq", "start_t").join(at_start, SESSION_KEYS)
    for d in days:
        at_horizon = scanned.filter((F.col("kind") == 2) & (F.col("h") == d)).select(
            *SESSION_KEYS, F.col("before_is_buy").alias(f"_c{d}"), F.col("before_amt").alias(f"_m{d}")
        )
        per_visit = per_visit.join(at_horizon, SESSION_KEYS)
    spill = scanned.filter((F.col("kind") == 1) & (F.col("before_is_start") > F.col("q")))
    deltas = (
        spill.select("userid", (F.col("q") + 1).alias("session_seq"), F.lit(1).alias("dc"),
                     F.col("amt").alias("dm"))
        .unionByName(
            spill.select("userid", (F.col("before_is_start") + 1).alias("session_seq"), F.lit(-1).alias("dc"),
                         (-F.col("amt")).alias("dm"))
        )
        .groupBy("userid", "session_seq")
        .agg(F.sum("dc").alias("dc"), F.sum("dm").alias("dm"))
    )
    per_visit = (
        per_visit.join(deltas, ["userid", "session_seq"], "left")
        .withColumn("dc", F.coalesce("dc", F.lit(0)).cast("long"))
        .withColumn("dm", F.coalesce("dm", F.lit(0.0)))
        .withColumn("_chunk", chunk_of_visit())
    )
    overlap = scan_visits(per_visit, order=["_chunk", "session_seq"], prior_sums=["dc", "dm"])
    cols = []
    for d in days:
        cols += [
            (F.col("_c") - F.col(f"_c{d}") + F.col("before_dc") + F.col("dc"))
            .cast("long").alias(f"purchases_in_last_{d}_days"),
            (F.col("_m") - F.col(f"_m{d}") + F.col("before_dm") + F.col("dm"))
            .cast("double").alias(f"money_spent_in_last_{d}_days"),
        ]
    return overlap.select(*SESSION_KEYS, *cols)


def trailing_purchases_in_any_order(ordered: DataFrame, history: DataFrame, days=(7, 30)) -> DataFrame:
    """The same as ``trailing_purchases`` for visits that are not numbered by time.

    A purchase counts if its visit has a smaller number and it is less than N
    days before the start, or after it. Two numbers differ first, from the top,
    in one binary digit, and above it they agree. So for each digit visits meet
    the purchases that have 0 where they have 1 and the same digits above, and
    each earlier purchase is met once. Within such a group purchases are
    counted in time order, latest first (a chunked scan); no visit is paired
    with a purchase.
    """
    top = history.agg(F.max("session_seq")).first()[0] or 0
    digits = F.sequence(F.lit(0), F.lit(max(int(top).bit_length() - 1, 0)))
    power = F.pow(F.lit(2), F.col("digit")).cast("long")

    def by_digit(df: DataFrame, value: int) -> DataFrame:
        """Each row under every digit of its visit's number that is ``value``, grouped by the digits above."""
        digit = F.floor(F.col("session_seq") / power) % 2
        return (
            df.withColumn("digit", F.explode(digits))
            .where(digit == value)
            .withColumn("userid", F.struct("userid", "digit", F.floor(F.col("session_seq") / (power * 2)).alias("above")))
            .drop("digit", "session_seq")
        )

    points = history.select(
        *SESSION_KEYS,
        "session_seq",
        F.explode(F.array(*map(F.lit, days))).alias("days"),
        (F.col("days") * F.lit(MICROS_PER_DAY) - F.col("start_t")).alias("ago"),
        F.lit(0).alias("is_buy"),
        F.lit(0.0).alias("amt"),
    )
    buys = ordered.filter(is_purchase()).select(
        "userid", "session_seq", (-F.col("t")).alias("ago"), F.lit(1).alias("is_buy"), amount().alias("amt")
    )
    stream = by_digit(points, 1).unionByName(by_digit(buys, 0), allowMissingColumns=True)
    scanned = scan_visits(
        stream.withColumn("_chunk", chunk_of(F.col("ago"))), order=["_chunk", "ago", "is_buy"], prior_sums=["is_buy", "amt"]
    )
    at_points = scanned.where("is_buy = 0").select("userid.userid", "sessionid", "days", "before_is_buy", "before_amt")
    cols = []
    for d in days:
        here = F.col("days") == d
        cols += [
            F.sum(F.when(here, F.col("before_is_buy")).otherwise(0)).cast("long").alias(f"purchases_in_last_{d}_days"),
            F.sum(F.when(here, F.col("before_amt")).otherwise(0.0)).cast("double").alias(f"money_spent_in_last_{d}_days"),
        ]
    return at_points.groupBy(*SESSION_KEYS).agg(*cols)


TRAILING_COLUMNS = [
    "purchases_in_last_7_days",
    "purchases_in_last_30_days",
    "money_spent_in_last_7_days",
    "money_spent_in_last_30_days",
]


# Reference SQL (DuckDB) for the history features, over the ordered events ``o``.
_VISITS_SQL = """,
v AS (
  SELECT userid, sessionid, any_value(session_seq) AS session_seq, min(t) AS start_t, max(t) AS end_t,
    count(*) AS pages,
    arg_min(CASE page_type WHEN 'cart' THEN 1 WHEN 'productDetail' THEN 2 WHEN 'other' THEN 3 WHEN 'main' THEN 4
      WHEN 'category' THEN 5 WHEN 'success' THEN 6 WHEN 'register' THEN 7 ELSE 0 END, pos) AS first_code,
    arg_max(CASE page_type WHEN 'cart' THEN 1 WHEN 'productDetail' THEN 2 WHEN 'other' THEN 3 WHEN 'main' THEN 4
      WHEN 'category' THEN 5 WHEN 'success' THEN 6 WHEN 'register' THEN 7 ELSE 0 END, pos) AS last_code,
    count(*) FILTER (WHERE page_type = 'cart') AS n_cart,
    count(*) FILTER (WHERE page_type = 'productDetail') AS n_productDetail,
    count(*) FILTER (WHERE page_type = 'other') AS n_other,
    count(*) FILTER (WHERE page_type = 'main') AS n_main,
    count(*) FILTER (WHERE page_type = 'category') AS n_category,
    count(*) FILTER (WHERE page_type = 'success') AS n_success,
    count(*) FILTER (WHERE is_view) AS views,
    max(price) FILTER (WHERE is_view) AS vmax, min(price) FILTER (WHERE is_view) AS vmin,
    avg(price) FILTER (WHERE is_view) AS vavg, sum(price) FILTER (WHERE is_view) AS vsum,
    arg_max(CASE WHEN price <> 0 THEN
      ((CASE WHEN old_product_price IS NULL OR old_product_price = 0 THEN price ELSE old_product_price END) - price)
      / (CASE WHEN old_product_price IS NULL OR old_product_price = 0 THEN price ELSE old_product_price END)
      ELSE 0 END, pos) FILTER (WHERE is_view) AS vdisc,
    count(*) FILTER (WHERE is_buy) AS purchases
  FROM o GROUP BY userid, sessionid
),
pv AS (
  SELECT v.*, lag(first_code) OVER w AS p_first, lag(last_code) OVER w AS p_last, lag(pages) OVER w AS p_pages,
    lag(start_t) OVER w AS p_start, lag(end_t) OVER w AS p_end,
    lag(n_cart) OVER w AS p_cart, lag(n_productDetail) OVER w AS p_pd, lag(n_other) OVER w AS p_other,
    lag(n_main) OVER w AS p_main, lag(n_category) OVER w AS p_cat, lag(n_success) OVER w AS p_succ,
    lag(views) OVER w AS p_views, lag(vmax) OVER w AS p_vmax, lag(vmin) OVER w AS p_vmin, lag(vavg) OVER w AS p_vavg,
    lag(vsum) OVER w AS p_vsum, lag(vdisc) OVER w AS p_vdisc,
    avg(pages) OVER (PARTITION BY userid ORDER BY session_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_pages,
    avg(purchases) OVER (PARTITION BY userid ORDER BY session_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_buys
  FROM v WINDOW w AS (PARTITION BY userid ORDER BY session_seq)
),
ov AS (SELECT o.*, pv.* EXCLUDE (userid, sessionid, session_seq, start_t) FROM o JOIN pv USING (userid, sessionid))
"""

PREV_SESSION_SUMMARY_SQL = ORDERED_EVENTS_SQL + _VISITS_SQL + """
SELECT event_id,
  CAST(coalesce(p_first, -1) AS BIGINT) AS last_first_page, CAST(coalesce(p_last, -1) AS BIGINT) AS last_last_page,
  CAST(coalesce(p_pages, 0) AS BIGINT) AS last_num_viewed_pages,
  CAST(coalesce(isodow(make_timestamp(p_start)) - 1, -1) AS BIGINT) AS last_weekday,
  CAST(coalesce(hour(make_timestamp(p_start)), -1) AS BIGINT) AS last_hour_of_day,
  coalesce((p_end - p_start) / 1e6, -1) AS last_session_length,
  CASE WHEN p_end IS NULL OR start_t = p_end THEN -1 ELSE (start_t - p_end) / 1e6 END AS last_time_since
FROM ov
"""

PREV_SESSION_PAGE_COUNTS_SQL = ORDERED_EVENTS_SQL + _VISITS_SQL + """
SELECT event_id, CAST(coalesce(p_cart, 0) AS BIGINT) AS last_nb_of_cart,
  CAST(coalesce(p_pd, 0) AS BIGINT) AS last_nb_of_productDetail, CAST(coalesce(p_other, 0) AS BIGINT) AS last_nb_of_other,
  CAST(coalesce(p_main, 0) AS BIGINT) AS last_nb_of_main, CAST(coalesce(p_cat, 0) AS BIGINT) AS last_nb_of_category,
  CAST(coalesce(p_succ, 0) AS BIGINT) AS last_nb_of_success
FROM ov
"""

PREV_SESSION_VIEWED_ITEMS_SQL = ORDERED_EVENTS_SQL + _VISITS_SQL + """
SELECT event_id, CAST(coalesce(p_views, 0) AS BIGINT) AS last_num_viewed_item,
  coalesce(p_vmax, 0) AS last_max_price_viewed_item, coalesce(p_vmin, 0) AS last_min_price_viewed_item,
  coalesce(p_vavg, 0) AS last_avg_price_viewed_item, coalesce(p_vsum, 0) AS last_total_price_viewed_item,
  coalesce(p_vdisc, 0) AS last_discount_rate_viewed_item
FROM ov
"""

USER_SESSION_HISTORY_SQL = ORDERED_EVENTS_SQL + _VISITS_SQL + """
SELECT event_id, CAST(session_seq - 1 AS BIGINT) AS num_user_sessions,
  coalesce(m_pages, -1) AS mean_session_length, coalesce(m_buys, -1) AS mean_success_rate
FROM ov
"""

_U_PRIOR = "(PARTITION BY userid ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_U = "(PARTITION BY userid ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

TIME_SINCE_LAST_PURCHASE_SQL = ORDERED_EVENTS_SQL + f"""
, x AS (SELECT *, last_value(CASE WHEN is_buy THEN t END IGNORE NULLS) OVER {_U_PRIOR} AS lb FROM o)
SELECT event_id, CASE WHEN session_seq = 1 OR lb IS NULL THEN -1.0 ELSE (t - lb) / 1e6 END
  AS time_since_last_purchase FROM x
"""

ACTIVITY_SINCE_PURCHASE_SQL = ORDERED_EVENTS_SQL + f"""
, x AS (SELECT *, last_value(CASE WHEN is_buy THEN session_seq END IGNORE NULLS) OVER {_U_PRIOR} AS ps,
          last_value(CASE WHEN is_buy THEN event_seq END IGNORE NULLS) OVER {_U_PRIOR} AS pe FROM o)
SELECT event_id, CAST(session_seq - coalesce(ps, 0) AS BIGINT) AS num_sessions_after_buy,
  CAST(event_seq - coalesce(pe, 0) AS BIGINT) AS num_pageview_after_buy FROM x
"""

CONVERSION_RATES_SQL = ORDERED_EVENTS_SQL + f"""
, d AS (SELECT *, amt - coalesce(lag(amt) OVER (PARTITION BY userid, sessionid ORDER BY pos), 0) AS d FROM o),
x AS (SELECT *, sum(CASE WHEN is_view THEN 1 ELSE 0 END) OVER {_U} AS nv,
        sum(CASE WHEN is_buy THEN 1 ELSE 0 END) OVER {_U} AS nb,
        sum(CASE WHEN is_cart AND d > 0 THEN 1 ELSE 0 END) OVER {_U} AS na FROM d)
SELECT event_id, CASE WHEN nv > 0 THEN nb / nv ELSE -1 END AS buy_to_detail_rate,
  CASE WHEN nv > 0 THEN na / nv ELSE -1 END AS cartadd_to_detail_rate FROM x
"""

LABEL_PURCHASE_HORIZONS_SQL = ORDERED_EVENTS_SQL + """
, fb AS (SELECT userid, session_seq, arg_min(t, event_seq) AS first_buy FROM o WHERE is_buy GROUP BY userid, session_seq),
nx AS (
  SELECT o.event_id, o.t, (SELECT arg_min(fb.first_buy, fb.session_seq) FROM fb
                          WHERE fb.userid = o.userid AND fb.session_seq > o.session_seq) AS tt
  FROM o
)
SELECT event_id,
  CAST(CASE WHEN tt - t < 7 * 86400000000 THEN 1 ELSE 0 END AS BIGINT) AS label_success_7_day,
  CAST(CASE WHEN tt - t < 14 * 86400000000 THEN 1 ELSE 0 END AS BIGINT) AS label_success_14_day,
  CAST(CASE WHEN tt - t < 30 * 86400000000 THEN 1 ELSE 0 END AS BIGINT) AS label_success_30_day
FROM nx
"""

TRAILING_PURCHASES_SQL = ORDERED_EVENTS_SQL + """
, vs AS (SELECT userid, sessionid, any_value(session_seq) AS session_seq, min(t) AS s FROM o GROUP BY userid, sessionid),
pb AS (SELECT userid, session_seq, t, amt FROM o WHERE is_buy),
agg AS (
  SELECT vs.userid, vs.sessionid,
    count(pb.t) FILTER (WHERE vs.s - pb.t < 7 * 86400000000) AS c7,
    count(pb.t) FILTER (WHERE vs.s - pb.t < 30 * 86400000000) AS c30,
    coalesce(sum(pb.amt) FILTER (WHERE vs.s - pb.t < 7 * 86400000000), 0) AS m7,
    coalesce(sum(pb.amt) FILTER (WHERE vs.s - pb.t < 30 * 86400000000), 0) AS m30
  FROM vs LEFT JOIN pb ON pb.userid = vs.userid AND pb.session_seq < vs.session_seq
  GROUP BY vs.userid, vs.sessionid
)
SELECT event_id, CAST(c7 AS BIGINT) AS purchases_in_last_7_days, CAST(c30 AS BIGINT) AS purchases_in_last_30_days,
  m7 AS money_spent_in_last_7_days, m30 AS money_spent_in_last_30_days
FROM o JOIN agg USING (userid, sessionid)
"""
