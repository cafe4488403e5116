"""What was bought in one order, and which products go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.functions.columns import cart_items, is_cart, is_purchase, is_view, price, view_discount
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL, visit_events
from clickfeatures.operators.windows import SESSION_KEYS
from clickfeatures.sources.storage import new_output_dir


def _in_orders(events: DataFrame) -> DataFrame:
    """Events with ``order_no``: a visit's purchases cut it into orders, each ending with its purchase."""
    before = Window.partitionBy(*SESSION_KEYS).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return visit_events(events).withColumn(
        "order_no", F.coalesce(F.sum(is_purchase().cast("long")).over(before), F.lit(0))
    )


def _basket_place():
    """Orders events of one order so that the one that gives the basket is the largest; null on all others."""
    return F.when(is_cart() & (cart_items() > 0), F.col("pos"))


def baskets(events: DataFrame) -> DataFrame:
    """The distinct products of each purchase, sorted: userid, sessionid, order_no, products.

    An order's basket is its latest cart event that lists products; without
    one, or with null entries alone, the purchase has no basket and no row.
    """
    orders = _in_orders(events).groupBy(*SESSION_KEYS, "order_no").agg(
        F.max(is_purchase()).alias("bought"), F.max_by("product_id", _basket_place()).alias("items")
    )
    products = F.array_sort(F.array_distinct(F.filter("items", lambda item: item.isNotNull())))
    return (
        orders.where("bought").select(*SESSION_KEYS, "order_no", products.alias("products")).where("size(products) > 0")
    )


def products_bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with lift: how much oftener than if they were bought independently.

    Equal baskets are counted first and paired once. A basket's pairs are
    formed one product at a time, so that none is held as a whole.
    """
    path = new_output_dir(events.sparkSession, "baskets")
    baskets(events).groupBy("products").agg(F.count("*").alias("n")).write.parquet(path)
    distinct = events.sparkSession.read.parquet(path)
    total = distinct.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    with_product = distinct.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    firsts = distinct.where("size(products) > 1").select("n", "products", F.posexplode("products").alias("i", "product_a"))
    pairs = (
        firsts.select("n", "product_a", F.explode(F.expr("slice(products, i + 2, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("n").alias("baskets"))
    )
    for side in ("a", "b"):
        own = with_product.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
        pairs = pairs.join(own, f"product_{side}")
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def discount_effect(events: DataFrame) -> DataFrame:
    """Per category, and for discounted and full-price views, how many reach a cart and how many are bought.

    A view counts as carted if a later cart event of its visit lists the
    product, and as bought if one of these gives a purchase its basket. Of each
    product in a visit only the last such cart events matter, so views meet
    one row each and no view is paired with all carts.
    """
    order = Window.partitionBy(*SESSION_KEYS, "order_no")
    placed = _in_orders(events).withColumn(
        "gives_basket", F.max(is_purchase()).over(order) & (F.max(_basket_place()).over(order) == F.col("pos"))
    )
    entries = placed.where(is_cart()).select(*SESSION_KEYS, "pos", "gives_basket", F.explode("product_id").alias("product"))
    carted = entries.groupBy(*SESSION_KEYS, "product").agg(
        F.max("pos").alias("last_cart"), F.max(F.when(F.col("gives_basket"), F.col("pos"))).alias("last_basket")
    )
    product = F.when(F.size("product_id") > 0, F.col("product_id")[0])
    views = placed.where(is_view() & (price() > 0)).select(
        *SESSION_KEYS, "pos", "product_category", product.alias("product"), (view_discount() > 0).alias("discounted")
    )
    found = views.where("product is not null").join(carted, [*SESSION_KEYS, "product"], "left")
    return found.groupBy("product_category", "discounted").agg(
        F.count("*").alias("views"),
        F.count_if(F.col("last_cart") > F.col("pos")).alias("carted_views"),
        F.count_if(F.col("last_basket") > F.col("pos")).alias("bought_views"),
    )


# Reference SQL (DuckDB): each purchase looks back for its cart, and baskets are joined with themselves.
PRODUCTS_BOUGHT_TOGETHER_SQL = ORDERED_EVENTS_SQL + """,
buys AS (
  SELECT userid, sessionid, pos, coalesce(lag(pos) OVER (PARTITION BY userid, sessionid ORDER BY pos), 0) AS since
  FROM o WHERE is_buy
),
carts AS (
  SELECT b.userid, b.sessionid, b.pos, arg_max(c.product_id, c.pos) AS items
  FROM buys b JOIN o c ON c.userid = b.userid AND c.sessionid = b.sessionid AND c.pos > b.since AND c.pos < b.pos
  WHERE c.is_cart AND c.n_items > 0 GROUP BY ALL
),
items AS (
  SELECT DISTINCT userid, sessionid, pos, item FROM (SELECT userid, sessionid, pos, unnest(items) AS item FROM carts)
  WHERE item IS NOT NULL
),
own AS (SELECT item, count(*) AS n FROM items GROUP BY item),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT userid, sessionid, pos FROM items))
SELECT a.item AS product_a, b.item AS product_b, count(*) AS baskets, any_value(x.n) AS baskets_a, any_value(y.n) AS baskets_b,
  count(*) * any_value(total.n) / (any_value(x.n) * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.userid = b.userid AND a.sessionid = b.sessionid AND a.pos = b.pos AND a.item < b.item
  JOIN own x ON x.item = a.item JOIN own y ON y.item = b.item, total
GROUP BY a.item, b.item
"""

# Reference SQL (DuckDB): each view is paired with the later carts of its visit.
DISCOUNT_EFFECT_SQL = ORDERED_EVENTS_SQL + """,
buys AS (
  SELECT userid, sessionid, pos, coalesce(lag(pos) OVER (PARTITION BY userid, sessionid ORDER BY pos), 0) AS since
  FROM o WHERE is_buy
),
given AS (
  SELECT b.userid, b.sessionid, max(c.pos) AS pos
  FROM buys b JOIN o c ON c.userid = b.userid AND c.sessionid = b.sessionid AND c.pos > b.since AND c.pos < b.pos
  WHERE c.is_cart AND c.n_items > 0 GROUP BY b.userid, b.sessionid, b.pos
),
v AS (
  SELECT userid, sessionid, pos, event_id, product_category, product_id[1] AS product,
    coalesce(nullif(old_product_price, 0), price) > price AS discounted
  FROM o WHERE is_view AND price > 0 AND product_id[1] IS NOT NULL
),
m AS (
  SELECT v.event_id, count(c.pos) > 0 AS carted, count(g.pos) > 0 AS bought
  FROM v LEFT JOIN o c ON c.userid = v.userid AND c.sessionid = v.sessionid AND c.pos > v.pos AND c.is_cart
      AND list_contains(c.product_id, v.product)
    LEFT JOIN given g ON g.userid = c.userid AND g.sessionid = c.sessionid AND g.pos = c.pos
  GROUP BY v.event_id
)
SELECT product_category, discounted, count(*) AS views, count(*) FILTER (WHERE carted) AS carted_views,
  count(*) FILTER (WHERE bought) AS bought_views FROM v JOIN m USING (event_id) GROUP BY ALL
"""
