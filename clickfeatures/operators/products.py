"""Distinct products viewed, and carted, so far in a user's whole history.

Only each product's first appearance per user is kept (an aggregate keyed by
user and product, so a heavy user spreads over its products). A user's
products are put in the order of their ids once, each with its first place in
the history. The set at an event is then those with a place up to the
event's, already in order, and is written as text row by row: no set is
sorted, held in a window or carried from event to event. The text itself still
grows with the user's products on every event. Where its size is enough,
``set_sizes`` counts without writing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import is_cart, is_view
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL
from clickfeatures.operators.scan import chunk_of_visit, scan_visits
from clickfeatures.operators.windows import SESSION_KEYS, running, visit

#: Visits that share a copy of their user's products.
LIST_VISITS = 64


def _first_appearances(ordered: DataFrame, cond, kind: str) -> DataFrame:
    """Each (user, product)'s first appearance in history order.

    A min-by aggregate keyed by (user, product): partial aggregation keeps
    only one row per key and map task, so a product viewed millions of
    times by one crawler never lands in one task.
    """
    entries = ordered.filter(cond & F.col("product_id").isNotNull()).select(
        "userid", "sessionid", "session_seq", "pos", "event_seq", F.explode("product_id").alias("pid")
    ).filter(F.col("pid").isNotNull())
    first = entries.groupBy("userid", "pid").agg(
        F.min_by(F.struct("sessionid", "session_seq", "pos", "event_seq"), F.col("event_seq")).alias("_f")
    )
    return first.select(
        "userid", F.col("_f.sessionid").alias("sessionid"), F.col("_f.session_seq").alias("session_seq"),
        F.col("_f.pos").alias("pos"), F.col("_f.event_seq").alias("event_seq"), "pid",
    ).withColumn("kind", F.lit(kind))


def first_appearances(ordered: DataFrame) -> DataFrame:
    """Where each user first viewed (``kind`` v) and first carted (c) each product."""
    return _first_appearances(ordered, is_view(), "v").unionByName(_first_appearances(ordered, is_cart(), "c"))


def products_by_visit(firsts: DataFrame, visits: DataFrame) -> DataFrame:
    """Per visit the number of products in both sets by its end (``_products``)."""
    new = visits.select(*SESSION_KEYS, "session_seq", chunk_of_visit().alias("_chunk")).join(
        firsts.groupBy(*SESSION_KEYS).agg(F.count(F.lit(1)).alias("new")), SESSION_KEYS, "left"
    )
    scanned = scan_visits(new, order=["_chunk", "session_seq"], prior_sums=["new"])
    return scanned.select(*SESSION_KEYS, (F.col("before_new") + F.coalesce("new", F.lit(0))).alias("_products"))


def product_lists(ordered: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per visit the products that the user had viewed (``_list_v``) and carted (``_list_c``) by its end.

    Products stand in the order of their ids, each as JSON text with its first
    place in the history. A user's lists are copied to chunks of visits before
    they are cut to single visits, so that many tasks share a heavy user.
    ``firsts`` are the ``first_appearances``.
    """
    text = F.to_json(F.array("pid"))
    entry = F.struct("pid", F.col("event_seq").alias("at"), text.substr(F.lit(2), F.length(text) - 2).alias("text"))
    lists = firsts.groupBy("userid").agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == kind, entry))), lambda x: x.dropFields("pid"))
        .alias(f"_list_{kind}") for kind in ("v", "c")
    ])
    chunk = F.floor(F.max("session_seq") / F.lit(LIST_VISITS)).alias("_chunk")
    visits = ordered.groupBy(*SESSION_KEYS).agg(F.max("event_seq").alias("_end"), chunk)
    copies = visits.select("userid", "_chunk").distinct().join(lists, "userid")
    cut = [F.filter(f"_list_{kind}", lambda x: x["at"] <= F.col("_end")).alias(f"_list_{kind}") for kind in ("v", "c")]
    return visits.join(copies.hint("shuffle_hash"), ["userid", "_chunk"], "left").select(*SESSION_KEYS, *cut)


def product_sets_columns() -> list:
    """viewed_products and cart_products as sorted, compact JSON arrays, from ``product_lists`` and event_seq."""

    def so_far(products: str):
        texts = F.transform(F.filter(products, lambda x: x["at"] <= F.col("event_seq")), lambda x: x["text"])
        return F.coalesce(F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]")), F.lit("[]"))

    return [so_far("_list_v").alias("viewed_products"), so_far("_list_c").alias("cart_products")]


def set_sizes(ordered: DataFrame, visits: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(marks, entering) for the size of a set: new products so far in the visit, and those of earlier visits (``_before_{kind}``)."""
    firsts = _first_appearances(ordered, is_view() if kind == "v" else is_cart(), kind)
    here = firsts.groupBy(*SESSION_KEYS, "pos").agg(F.count(F.lit(1)).alias("n"))
    marks = here.select(*SESSION_KEYS, "pos", F.sum("n").over(running(visit())).alias("v"))
    new = visits.select(*SESSION_KEYS, "session_seq", chunk_of_visit().alias("_chunk")).join(
        firsts.groupBy(*SESSION_KEYS).agg(F.count(F.lit(1)).alias("new")), SESSION_KEYS, "left"
    )
    entering = scan_visits(new, order=["_chunk", "session_seq"], prior_sums=["new"])
    return marks, entering.select(*SESSION_KEYS, F.col("before_new").alias(f"_before_{kind}"))


def set_sizes_columns() -> list:
    """viewed_products and cart_products as numbers of products."""
    return [
        (F.col(f"_before_{kind}") + F.coalesce(f"_new_{kind}", F.lit(0))).alias(name)
        for kind, name in (("v", "viewed_products"), ("c", "cart_products"))
    ]


# Reference SQL (DuckDB): running distinct sets over the user's whole history.
PRODUCT_SETS_SQL = ORDERED_EVENTS_SQL + """
, x AS (
  SELECT event_id,
    flatten(list(product_id) FILTER (WHERE is_view AND product_id IS NOT NULL) OVER w) AS vl,
    flatten(list(product_id) FILTER (WHERE is_cart AND product_id IS NOT NULL) OVER w) AS cl
  FROM o WINDOW w AS (PARTITION BY userid ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT event_id, CAST(to_json(list_sort(list_distinct(coalesce(vl, [])))) AS VARCHAR) AS viewed_products,
  CAST(to_json(list_sort(list_distinct(coalesce(cl, [])))) AS VARCHAR) AS cart_products FROM x
"""
