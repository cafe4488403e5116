"""Approximate statistics for dashboards over the full log.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): they
keep exact hash lists while a group is small, so small groups are counted
exactly, and grow to a fixed-size sketch (2**lg_k registers) for heavy
users and crawlers. Quantiles use Spark's mergeable quantile summaries.
Both aggregate partially on the map side, so memory per task is bounded by
the sketch size, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import is_view, utc_day
from clickfeatures.sources.clickstream import EVENTS_TABLE_SQL


def distinct_estimate(col: str, lg_k: int = 14) -> F.Column:
    """Estimated distinct count of ``col`` from a mergeable HLL sketch with 2**lg_k registers.

    Values enter as their 64-bit hash, because the sketch skips empty
    strings and "" is a real user id here.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(col), lg_k)).cast("double")


def approx_daily_distinct_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct userids per UTC day ("" counts as one user)."""
    return events.groupBy(utc_day(F.unix_micros("date")).alias("day")).agg(
        distinct_estimate("userid", lg_k).alias("users_estimate")
    )


def approx_purchase_gap_quantiles(intervals: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of all purchase gaps; rank error at most 1/accuracy of the count."""
    qs = list(quantiles)
    values = intervals.agg(F.percentile_approx("gap_seconds", qs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("gap")))
        .alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.gap").cast("double").alias("gap_seconds"))


def approx_session_length_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of pages per visit, by UTC day of the visit's start."""
    q = F.percentile_approx("pages", [0.5, 0.9], accuracy)
    return (
        sessions.groupBy(utc_day(F.unix_micros("start")).alias("day"))
        .agg(q.alias("q"))
        .select("day", F.col("q")[0].cast("double").alias("median_pages"),
                F.col("q")[1].cast("double").alias("p90_pages"))
    )


def approx_top_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed products (first list entry of each view) with their view counts.

    Counts are exact: a distributed aggregate whose partial step combines
    map-side and spills when needed, followed by a bounded top-k (only k
    rows per task reach the driver), so the estimate error is 0.
    """
    views = events.filter(is_view() & F.col("product_id").isNotNull() & (F.size("product_id") > 0)).select(
        F.col("product_id")[0].alias("product_id")
    )
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("views_estimate"))
    return counts.orderBy(F.col("views_estimate").desc(), F.col("product_id")).limit(k)


def approx_distinct_products_per_user(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct products each user has viewed (users with a non-empty view list)."""
    entries = events.filter(is_view() & F.col("product_id").isNotNull() & (F.size("product_id") > 0)).select(
        "userid", F.explode("product_id").alias("pid")
    )
    return entries.groupBy("userid").agg(
        distinct_estimate("pid", lg_k).alias("products_estimate")
    )


# Reference SQL (DuckDB) for the one estimate computed exactly.
APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id[1] AS product_id, CAST(count(*) AS DOUBLE) AS views_estimate
FROM (""" + EVENTS_TABLE_SQL + """) WHERE page_type = 'productDetail' AND len(product_id) > 0
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""
