"""What searches lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.functions.columns import amount, is_cart, is_purchase, is_view
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL, visit_events
from clickfeatures.operators.windows import SESSION_KEYS, running, visit
from clickfeatures.plans.reports import normalize_search_term


def search_outcomes(events: DataFrame) -> DataFrame:
    """Per search term: its searches, those followed by views, carts and purchases, and the revenue.

    A search lasts until the visit's next search for another term; asking again
    for the same term goes on with it. Searches are told apart by running
    windows within the visit, then reduced to a row each before the shuffle.
    """
    found = normalize_search_term(F.col("search_words"))
    asked = visit_events(events).withColumn("asked", F.when(found != "", found))
    before = Window.partitionBy(*SESSION_KEYS).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    last = asked.withColumn("last_asked", F.last("asked", ignorenulls=True).over(before))
    begins = F.col("asked").isNotNull() & ~F.col("asked").eqNullSafe(F.col("last_asked"))
    spans = last.select(
        "*",
        F.coalesce("asked", "last_asked").alias("term"),
        F.sum(begins.cast("long")).over(running(visit())).alias("search"),
    ).where("term is not null")

    def any_of(condition):
        return F.max(condition.cast("long"))

    searches = spans.groupBy(*SESSION_KEYS, "search", "term").agg(
        any_of(is_view()).alias("view"),
        any_of(is_cart()).alias("cart"),
        any_of(is_purchase()).alias("purchase"),
        F.sum(F.when(is_purchase(), amount()).otherwise(0.0)).alias("revenue"),
    )
    return searches.groupBy("term").agg(
        F.count("*").alias("searches"),
        *[F.sum(name).alias(f"with_{name}") for name in ("view", "cart", "purchase")],
        F.sum("revenue").alias("revenue"),
    )


# Reference SQL (DuckDB): each search looks ahead to the next one for another term.
SEARCH_OUTCOMES_SQL = ORDERED_EVENTS_SQL + r""",
a AS (
  SELECT userid, sessionid, pos, lower(replace(regexp_replace(regexp_replace(search_words,
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g'), 'İ', 'i' || chr(775))) AS term
  FROM o WHERE search_words IS NOT NULL
),
b AS (SELECT *, lag(term) OVER w AS before FROM a WHERE term <> '' WINDOW w AS (PARTITION BY userid, sessionid ORDER BY pos)),
c AS (SELECT *, lead(pos) OVER (PARTITION BY userid, sessionid ORDER BY pos) AS until FROM b WHERE term IS DISTINCT FROM before),
s AS (
  SELECT c.term, c.userid, c.sessionid, c.pos, bool_or(is_view) AS v, bool_or(is_cart) AS k, bool_or(is_buy) AS p,
    coalesce(sum(amt) FILTER (WHERE is_buy), 0) AS r
  FROM c JOIN o ON o.userid = c.userid AND o.sessionid = c.sessionid AND o.pos >= c.pos AND o.pos < coalesce(c.until, 1e18)
  GROUP BY ALL
)
SELECT term, count(*) AS searches, count(*) FILTER (WHERE v) AS with_view, count(*) FILTER (WHERE k) AS with_cart,
  count(*) FILTER (WHERE p) AS with_purchase, sum(r) AS revenue FROM s GROUP BY term
"""
