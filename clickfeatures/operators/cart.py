"""Cart items priced at the user's latest earlier view of each product.

An as-of join without pairing: cart entries (one row per list entry, repeats
kept) and views (first list entry) are unioned and partitioned by (userid,
product); a running ``last`` over history order gives each entry the price
and old price of the latest earlier view. Entries never viewed get 0. The
priced entries are aggregated per cart event and carried forward inside
the visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.functions.columns import amount, cart_items, is_cart, is_view, old_price, price
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL
from clickfeatures.operators.scan import chunk_of_visit, scan_visits
from clickfeatures.operators.windows import SESSION_KEYS

CART_PRICE_COLUMNS = ["max_price_cart_item", "min_price_cart_item", "avg_discount", "discount_avg"]


def priced_cart_entries(ordered: DataFrame, within_visit: bool = False) -> DataFrame:
    """One row per entry of each non-empty cart event, with price p and old price o.

    ``within_visit`` prices entries only from views of the same visit.
    """
    scope = SESSION_KEYS if within_visit else ["userid"]
    entries = ordered.filter(is_cart() & (cart_items() > 0)).select(
        *SESSION_KEYS, "pos", "event_seq", F.posexplode("product_id").alias("_idx", "pid")
    )
    views = ordered.filter(
        is_view() & F.col("product_id").isNotNull() & (F.size("product_id") > 0)
    ).select(
        *SESSION_KEYS,
        "pos",
        "event_seq",
        F.col("product_id")[0].alias("pid"),
        F.struct(price().alias("p"), old_price().alias("o")).alias("_seen"),
    ).filter(F.col("pid").isNotNull())
    # Only views of a (user[, visit], product) that some cart holds can price an entry.
    carted = entries.select(*scope, "pid").distinct()
    views = views.join(carted, [*scope, "pid"], "left_semi")
    stream = views.withColumn("_idx", F.lit(None).cast("int")).unionByName(
        entries.withColumn("_seen", F.lit(None).cast(views.schema["_seen"].dataType))
    )
    w = (
        Window.partitionBy(*scope, "pid")
        .orderBy("event_seq", F.col("_idx").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = F.last("_seen", ignorenulls=True).over(w)
    return (
        stream.withColumn("_last", seen)
        .filter(F.col("_idx").isNotNull())
        .select(
            *SESSION_KEYS,
            "pos",
            "_idx",
            "pid",
            F.coalesce(F.col("_last.p"), F.lit(0.0)).alias("p"),
            F.coalesce(F.col("_last.o"), F.lit(0.0)).alias("o"),
        )
    )


def cart_prices(entries: DataFrame) -> DataFrame:
    """Per non-empty cart event: max and min entry price and the two discount measures."""
    return entries.groupBy(*SESSION_KEYS, "pos").agg(
        F.max("p").alias("max_price_cart_item"),
        F.min("p").alias("min_price_cart_item"),
        F.when(F.sum("o") == 0, F.lit(0.0)).otherwise(1 - F.sum("p") / F.sum("o")).alias("avg_discount"),
        F.avg(F.when(F.col("o") == 0, F.lit(0.0)).otherwise(1 - F.col("p") / F.col("o"))).alias("discount_avg"),
    )


def cart_marks(ordered: DataFrame) -> DataFrame:
    """Marks for ``attach.carry_marks``: each non-empty cart event's prices and discounts."""
    carts = cart_prices(priced_cart_entries(ordered))
    return carts.select(*SESSION_KEYS, "pos", F.struct(*CART_PRICE_COLUMNS).alias("v"))


def cart_item_prices_columns(carried: str = "_cart") -> list:
    """Max/min entry price and discounts of the latest non-empty cart so far in the visit; 0 before."""
    return [F.coalesce(F.col(carried)[c], F.lit(0.0)).alias(c) for c in CART_PRICE_COLUMNS]


PREV_CART_COLUMNS = [
    "last_num_cart_item",
    "last_current_price_cart_item",
    "last_avg_price_cart_item",
    "last_max_price_cart_item",
    "last_min_price_cart_item",
    "last_avg_discount",
    "last_discount_avg",
]


def previous_visit_cart(ordered: DataFrame, visits: DataFrame) -> DataFrame:
    """Per visit: the closing cart state of the user's previous visit, priced from its own views."""
    n = cart_items()
    cart_pos = F.when(is_cart(), F.col("pos"))
    full_pos = F.when(is_cart() & (n > 0), F.col("pos"))
    closing_state = ordered.groupBy(*SESSION_KEYS).agg(
        F.max_by(n, cart_pos).alias("num_cart_item"),
        F.max_by(amount(), cart_pos).alias("current_price_cart_item"),
        F.max_by(F.when(n > 0, amount() / n), full_pos).alias("avg_price_cart_item"),
    )
    carts = cart_prices(priced_cart_entries(ordered, within_visit=True))
    closing_prices = carts.groupBy(*SESSION_KEYS).agg(
        F.max_by(F.struct(*CART_PRICE_COLUMNS), F.col("pos")).alias("_c")
    ).select(*SESSION_KEYS, *[F.col(f"_c.{c}").alias(c) for c in CART_PRICE_COLUMNS])
    closing = (
        visits.select(*SESSION_KEYS, "session_seq", chunk_of_visit().alias("_chunk"))
        .join(closing_state, SESSION_KEYS, "left")
        .join(closing_prices, SESSION_KEYS, "left")
    )
    src = ["num_cart_item", "current_price_cart_item", "avg_price_cart_item"] + CART_PRICE_COLUMNS
    out = scan_visits(closing, order=["_chunk", "session_seq"], lags=src)
    for c in src:
        out = out.withColumn(f"last_{c}", F.coalesce(F.col(f"lag_{c}"), F.lit(0)))
    out = out.withColumn("last_num_cart_item", F.col("last_num_cart_item").cast("long"))
    for c in PREV_CART_COLUMNS[1:]:
        out = out.withColumn(c, F.col(c).cast("double"))
    return out.select(*SESSION_KEYS, *PREV_CART_COLUMNS)


# Reference SQL (DuckDB): cart entries priced with an ASOF join on the latest
# earlier view of the same product by the same user.
_CART_ENTRIES_SQL = """,
ent AS (
  SELECT userid, sessionid, pos, event_seq, session_seq, unnest(product_id) AS pid FROM o WHERE is_cart AND n_items > 0
),
vw AS (
  SELECT userid, sessionid, event_seq, product_id[1] AS pid, price AS p,
    CASE WHEN old_product_price IS NULL OR old_product_price = 0 THEN price ELSE old_product_price END AS oo
  FROM o WHERE is_view AND product_id IS NOT NULL AND len(product_id) > 0 AND product_id[1] IS NOT NULL
),
priced AS (
  SELECT e.userid, e.sessionid, e.pos, coalesce(v.p, 0) AS p, coalesce(v.oo, 0) AS oo
  FROM ent e ASOF LEFT JOIN vw v ON e.userid = v.userid AND e.pid = v.pid AND e.event_seq > v.event_seq
),
carts AS (
  SELECT userid, sessionid, pos, max(p) AS mx, min(p) AS mn,
    CASE WHEN sum(oo) = 0 THEN 0 ELSE 1 - sum(p) / sum(oo) END AS ad,
    avg(CASE WHEN oo = 0 THEN 0 ELSE 1 - p / oo END) AS da
  FROM priced GROUP BY userid, sessionid, pos
),
oc AS (
  SELECT o.event_id,
    last_value(c.mx IGNORE NULLS) OVER w AS mx, last_value(c.mn IGNORE NULLS) OVER w AS mn,
    last_value(c.ad IGNORE NULLS) OVER w AS ad, last_value(c.da IGNORE NULLS) OVER w AS da
  FROM o LEFT JOIN carts c USING (userid, sessionid, pos)
  WINDOW w AS (PARTITION BY o.userid, o.sessionid ORDER BY o.pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

CART_ITEM_PRICES_SQL = ORDERED_EVENTS_SQL + _CART_ENTRIES_SQL + """
SELECT event_id, coalesce(mx, 0) AS max_price_cart_item, coalesce(mn, 0) AS min_price_cart_item FROM oc
"""

CART_DISCOUNTS_SQL = ORDERED_EVENTS_SQL + _CART_ENTRIES_SQL + """
SELECT event_id, coalesce(ad, 0) AS avg_discount, coalesce(da, 0) AS discount_avg FROM oc
"""

PREV_SESSION_CART_SQL = ORDERED_EVENTS_SQL + (
    _CART_ENTRIES_SQL.replace("e.userid = v.userid AND e.pid", "e.userid = v.userid AND e.sessionid = v.sessionid AND e.pid")
) + """,
closing AS (
  SELECT o.userid, o.sessionid, any_value(o.session_seq) AS session_seq,
    arg_max(o.n_items, o.pos) FILTER (WHERE o.is_cart) AS n,
    arg_max(o.amt, o.pos) FILTER (WHERE o.is_cart) AS a,
    arg_max(o.amt / o.n_items, o.pos) FILTER (WHERE o.is_cart AND o.n_items > 0) AS av,
    arg_max(c.mx, o.pos) FILTER (WHERE c.mx IS NOT NULL) AS mx,
    arg_max(c.mn, o.pos) FILTER (WHERE c.mx IS NOT NULL) AS mn,
    arg_max(c.ad, o.pos) FILTER (WHERE c.mx IS NOT NULL) AS ad,
    arg_max(c.da, o.pos) FILTER (WHERE c.mx IS NOT NULL) AS da
  FROM o LEFT JOIN carts c USING (userid, sessionid, pos)
  GROUP BY o.userid, o.sessionid
),
prev AS (
  SELECT userid, sessionid, lag(n) OVER w AS n, lag(a) OVER w AS a, lag(av) OVER w AS av, lag(mx) OVER w AS mx,
    lag(mn) OVER w AS mn, lag(ad) OVER w AS ad, lag(da) OVER w AS da
  FROM closing WINDOW w AS (PARTITION BY userid ORDER BY session_seq)
)
SELECT event_id, CAST(coalesce(n, 0) AS BIGINT) AS last_num_cart_item, coalesce(a, 0) AS last_current_price_cart_item,
  coalesce(av, 0) AS last_avg_price_cart_item, coalesce(mx, 0) AS last_max_price_cart_item,
  coalesce(mn, 0) AS last_min_price_cart_item, coalesce(ad, 0) AS last_avg_discount, coalesce(da, 0) AS last_discount_avg
FROM o JOIN prev USING (userid, sessionid)
"""
