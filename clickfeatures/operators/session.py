"""Running features within one visit.

Each ``*_columns`` function returns named column expressions over ordered
events (see ``ordering.order_events``). All windows are partitioned by
(userid, sessionid), the partitioning the ordered events already have, and
ordered by the in-visit position, so selecting many of them at once gives a
single window operator and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.functions.columns import (
    amount,
    cart_items,
    is_cart,
    is_purchase,
    is_view,
    price,
    seconds_between,
    utc_hour,
    utc_weekday,
    view_discount,
)
from clickfeatures.operators.windows import SESSION_KEYS, prior, running, visit, whole_visit
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL
from clickfeatures.schema import COUNTED_PAGE_TYPES


def _count_if(cond):
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def calendar_columns() -> list[Column]:
    """UTC weekday (Monday 0) and hour of the event's own time."""
    return [utc_weekday(F.col("t")).alias("weekday"), utc_hour(F.col("t")).alias("hour_of_day")]


def cart_snapshot_columns() -> list[Column]:
    """The event's own amount, and its item count on cart events; nothing carried."""
    return [
        amount().alias("cart_amount"),
        F.when(is_cart(), cart_items()).otherwise(F.lit(0)).cast("long").alias("number_of_products_in_cart"),
    ]


def page_sequence_columns() -> list[Column]:
    """Current, previous and landing page type, and the page number in the visit."""
    return [
        F.col("page_type").alias("current_page_type"),
        F.lag("page_type").over(visit()).alias("previous_page_type"),
        F.first("page_type", ignorenulls=False).over(running(visit())).alias("first_page_type"),
        F.col("pos").alias("number_of_pages"),
    ]


def session_timing_columns() -> list[Column]:
    """Seconds since the visit began and since the previous page (-1 on the first)."""
    return [
        seconds_between(F.col("t"), F.col("start_t")).alias("session_length"),
        F.when(F.col("pos") == 1, F.lit(-1.0))
        .otherwise(seconds_between(F.col("t"), F.lag("t").over(visit())))
        .alias("time_elapsed_last_page"),
    ]


def time_since_cart_page_columns() -> list[Column]:
    """Seconds since the latest cart page of the visit: 0 on it, -1 before any."""
    last_cart = F.last(F.when(is_cart(), F.col("t")), ignorenulls=True).over(running(visit()))
    return [
        F.when(last_cart.isNull(), F.lit(-1.0))
        .otherwise(seconds_between(F.col("t"), last_cart))
        .alias("time_elapsed_last_cart_add")
    ]


def page_type_counts_columns() -> list[Column]:
    """Running count of each of the six counted page types in the visit."""
    return [
        _count_if(F.col("page_type") == F.lit(name)).over(running(visit())).alias(f"nb_of_{name}")
        for name in COUNTED_PAGE_TYPES
    ]


def search_count_columns() -> list[Column]:
    """Running count of events with non-empty search text."""
    has_text = F.col("search_words").isNotNull() & (F.col("search_words") != F.lit(""))
    return [_count_if(has_text).over(running(visit())).alias("number_of_search_words")]


def with_amount_change(df: DataFrame) -> DataFrame:
    """``_d``: amount minus the previous event's amount in the visit (0 before the first).

    ``_dw`` is the same except that the visit's first event is compared with
    the visit's last event (the source job's wrap-around, kept for parity).
    """
    last_of_visit = F.max_by(amount(), F.col("pos")).over(whole_visit())
    previous = F.lag(amount()).over(visit())
    return df.withColumn("_d", amount() - F.coalesce(previous, F.lit(0.0))).withColumn(
        "_dw", amount() - F.coalesce(previous, last_of_visit)
    )


def with_new_url_flag(df: DataFrame) -> DataFrame:
    """``_new_url``: true on the first event of each URL in the visit (null is one URL).

    A window keyed by the visit and the URL, which the visit partitioning
    already satisfies, so it adds a sort but no shuffle.
    """
    first_of_url = Window.partitionBy(*SESSION_KEYS, "current_url").orderBy("pos")
    return df.withColumn("_new_url", F.row_number().over(first_of_url) == 1)


def cart_change_counts_columns() -> list[Column]:
    """Running counts of rises and falls of the amount, on every page type (needs ``_d``)."""
    return [
        _count_if(F.col("_d") > 0).over(running(visit())).alias("nb_cart_add"),
        _count_if(F.col("_d") < 0).over(running(visit())).alias("nb_cart_dec"),
    ]


def unique_pages_columns() -> list[Column]:
    """Exact running count of distinct URLs (needs ``_new_url``)."""
    return [_count_if(F.col("_new_url")).over(running(visit())).alias("number_of_unique_pages")]


def viewed_price_stats_columns() -> list[Column]:
    """Count, max, min, mean and sum of viewed prices so far in the visit; 0 before any view."""
    vp = F.when(is_view(), price())
    w = running(visit())
    return [
        _count_if(is_view()).over(w).alias("num_viewed_item"),
        F.coalesce(F.max(vp).over(w), F.lit(0.0)).alias("max_price_viewed_item"),
        F.coalesce(F.min(vp).over(w), F.lit(0.0)).alias("min_price_viewed_item"),
        F.coalesce(F.avg(vp).over(w), F.lit(0.0)).alias("avg_price_viewed_item"),
        F.coalesce(F.sum(vp).over(w), F.lit(0.0)).alias("total_price_viewed_item"),
    ]


def viewed_discount_rate_columns() -> list[Column]:
    """Price and discount rate of the product on this view; 0 on other events."""
    return [
        F.when(is_view(), price()).otherwise(F.lit(0.0)).alias("current_price_viewed_item"),
        F.when(is_view(), view_discount()).otherwise(F.lit(0.0)).alias("discount_rate_viewed_item"),
    ]


def cart_state_columns() -> list[Column]:
    """Item count and amount of the latest cart event, and amount per item of the latest non-empty one."""
    w = running(visit())
    n = cart_items()
    return [
        F.coalesce(F.last(F.when(is_cart(), n), ignorenulls=True).over(w), F.lit(0))
        .cast("long")
        .alias("num_cart_item"),
        F.coalesce(F.last(F.when(is_cart(), amount()), ignorenulls=True).over(w), F.lit(0.0)).alias(
            "current_price_cart_item"
        ),
        F.coalesce(
            F.last(F.when(is_cart() & (n > 0), amount() / n), ignorenulls=True).over(w), F.lit(0.0)
        ).alias("avg_price_cart_item"),
    ]


def label_session_purchase_columns() -> list[Column]:
    """1 on every event of a visit that has a purchase, else 0."""
    return [
        F.max(F.when(is_purchase(), F.lit(1)).otherwise(F.lit(0)))
        .over(whole_visit())
        .cast("long")
        .alias("label_success_current_session")
    ]


def prior_in_visit(col):
    """Latest non-null value of ``col`` strictly before the current event in the visit."""
    return F.last(col, ignorenulls=True).over(prior(visit()))


# Reference SQL (DuckDB) for the in-visit features, over the ordered events ``o``.
_S = "(PARTITION BY userid, sessionid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_SL = "(PARTITION BY userid, sessionid ORDER BY pos)"

PAGE_SEQUENCE_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id, page_type AS current_page_type, lag(page_type) OVER {_SL} AS previous_page_type,
       first_value(page_type) OVER {_S} AS first_page_type, pos AS number_of_pages FROM o
"""

SESSION_TIMING_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id, (t - min(t) OVER {_S}) / 1e6 AS session_length,
       CASE WHEN pos = 1 THEN -1.0 ELSE (t - lag(t) OVER {_SL}) / 1e6 END AS time_elapsed_last_page FROM o
"""

TIME_SINCE_CART_PAGE_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id, coalesce((t - last_value(CASE WHEN is_cart THEN t END IGNORE NULLS) OVER {_S}) / 1e6, -1.0)
       AS time_elapsed_last_cart_add FROM o
"""

PAGE_TYPE_COUNTS_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id,
  CAST(sum(CASE WHEN page_type = 'cart' THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_of_cart,
  CAST(sum(CASE WHEN page_type = 'productDetail' THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_of_productDetail,
  CAST(sum(CASE WHEN page_type = 'other' THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_of_other,
  CAST(sum(CASE WHEN page_type = 'main' THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_of_main,
  CAST(sum(CASE WHEN page_type = 'category' THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_of_category,
  CAST(sum(CASE WHEN page_type = 'success' THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_of_success
FROM o
"""

SEARCH_COUNT_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id, CAST(sum(CASE WHEN search_words <> '' THEN 1 ELSE 0 END) OVER {_S} AS BIGINT)
       AS number_of_search_words FROM o
"""

CART_CHANGE_COUNTS_SQL = ORDERED_EVENTS_SQL + f"""
, d AS (SELECT *, amt - coalesce(lag(amt) OVER {_SL}, 0) AS d FROM o)
SELECT event_id, CAST(sum(CASE WHEN d > 0 THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_cart_add,
       CAST(sum(CASE WHEN d < 0 THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS nb_cart_dec FROM d
"""

UNIQUE_PAGES_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id, CAST(len(list_distinct(list(coalesce('u:' || current_url, 'null')) OVER {_S})) AS BIGINT)
       AS number_of_unique_pages FROM o
"""

VIEWED_PRICE_STATS_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id, CAST(sum(CASE WHEN is_view THEN 1 ELSE 0 END) OVER {_S} AS BIGINT) AS num_viewed_item,
  coalesce(max(CASE WHEN is_view THEN price END) OVER {_S}, 0) AS max_price_viewed_item,
  coalesce(min(CASE WHEN is_view THEN price END) OVER {_S}, 0) AS min_price_viewed_item,
  coalesce(avg(CASE WHEN is_view THEN price END) OVER {_S}, 0) AS avg_price_viewed_item,
  coalesce(sum(CASE WHEN is_view THEN price END) OVER {_S}, 0) AS total_price_viewed_item
FROM o
"""

VIEWED_DISCOUNT_RATE_SQL = ORDERED_EVENTS_SQL + """
SELECT event_id, CASE WHEN is_view THEN price ELSE 0 END AS current_price_viewed_item,
  CASE WHEN is_view AND price <> 0 THEN
    ((CASE WHEN old_product_price IS NULL OR old_product_price = 0 THEN price ELSE old_product_price END) - price)
    / (CASE WHEN old_product_price IS NULL OR old_product_price = 0 THEN price ELSE old_product_price END)
  ELSE 0 END AS discount_rate_viewed_item
FROM o
"""

CART_STATE_SQL = ORDERED_EVENTS_SQL + f"""
SELECT event_id,
  CAST(coalesce(last_value(CASE WHEN is_cart THEN n_items END IGNORE NULLS) OVER {_S}, 0) AS BIGINT) AS num_cart_item,
  coalesce(last_value(CASE WHEN is_cart THEN amt END IGNORE NULLS) OVER {_S}, 0) AS current_price_cart_item,
  coalesce(last_value(CASE WHEN is_cart AND n_items > 0 THEN amt / n_items END IGNORE NULLS) OVER {_S}, 0)
    AS avg_price_cart_item
FROM o
"""

CART_SNAPSHOT_SQL = ORDERED_EVENTS_SQL + """
SELECT event_id, amt AS cart_amount, CAST(CASE WHEN is_cart THEN n_items ELSE 0 END AS BIGINT)
       AS number_of_products_in_cart FROM o
"""

CALENDAR_FEATURES_SQL = ORDERED_EVENTS_SQL + """
SELECT event_id, CAST(isodow(date) - 1 AS BIGINT) AS weekday, CAST(hour(date) AS BIGINT) AS hour_of_day FROM o
"""

EVENT_IDENTITY_SQL = ORDERED_EVENTS_SQL + "SELECT event_id, date, userid, sessionid FROM o"

ENCODE_PAGE_TYPE_SQL = ORDERED_EVENTS_SQL + """
SELECT event_id, page_type, CAST(CASE page_type WHEN 'cart' THEN 1 WHEN 'productDetail' THEN 2 WHEN 'other' THEN 3
  WHEN 'main' THEN 4 WHEN 'category' THEN 5 WHEN 'success' THEN 6 WHEN 'register' THEN 7 ELSE 0 END AS BIGINT)
  AS page_type_code FROM o
"""

LABEL_SESSION_PURCHASE_SQL = ORDERED_EVENTS_SQL + """
SELECT event_id, CAST(max(CASE WHEN is_buy THEN 1 ELSE 0 END) OVER (PARTITION BY userid, sessionid) AS BIGINT)
       AS label_success_current_session FROM o
"""
