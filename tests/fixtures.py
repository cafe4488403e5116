"""Small hand-built inputs in the raw log's layout.

The rows below are made up for the tests: two users, five visits, with
repeated products, an empty cart, several purchases in one visit and a
register page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("referrer_url", T.StringType()),
        T.StructField("current_url", T.StringType()),
        T.StructField("page_type", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("cart_amount", T.DoubleType()),
        T.StructField("userid", T.StringType()),
        T.StructField("sessionid", T.StringType()),
        T.StructField("search_words", T.StringType()),
        T.StructField("old_product_price", T.DoubleType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("page_category", T.StringType()),
        T.StructField("product_id", T.ArrayType(T.StringType())),
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# (event_id, userid, sessionid, date, page_type, url, product_id, price, old price, amount, search)
GOLDEN = [
    (1, "u1", "s1", "2024-01-01 10:00:00", "main", "/", None, None, None, None, None),
    (2, "u1", "s1", "2024-01-01 10:00:30", "productDetail", "/a", ["A"], 80.0, 100.0, None, "red shoes"),
    (3, "u1", "s1", "2024-01-01 10:01:00", "productDetail", "/b", ["B"], 50.0, 50.0, None, None),
    (4, "u1", "s1", "2024-01-01 10:02:00", "cart", "/cart", ["A", "B"], None, None, 130.0, None),
    (5, "u1", "s1", "2024-01-01 10:03:00", "success", "/ok", None, None, None, 130.0, None),
    (6, "u1", "s2", "2024-01-03 09:00:00", "cart", "/cart", ["A", "C"], None, None, 100.0, None),
    (7, "u1", "s2", "2024-01-03 09:01:00", "cart", "/cart", [], None, None, None, None),
    (8, "u1", "s2", "2024-01-03 09:02:00", "register", "/join", None, None, None, None, None),
    (9, "u1", "s3", "2024-01-08 10:03:00", "productDetail", "/a", ["A"], 60.0, 100.0, None, None),
    (10, "u1", "s3", "2024-01-08 10:04:00", "success", "/ok", None, None, None, 60.0, None),
    (11, "u1", "s3", "2024-01-08 10:06:00", "success", "/ok", None, None, None, 20.0, None),
    (12, "u1", "s3", "2024-01-08 10:07:00", "other", "/help", None, None, None, None, None),
    (13, "u1", "s4", "2024-01-28 12:00:00", "cart", "/cart", ["A"], None, None, 60.0, None),
    (14, "u1", "s4", "2024-01-28 12:01:00", "success", "/ok", None, None, None, 60.0, None),
    (15, "u2", "s1", "2024-01-02 00:00:00", "category", "/c", None, None, None, None, None),
]


def raw_rows(spark: SparkSession, rows) -> DataFrame:
    """Rows (in the GOLDEN tuple shape) as a raw log table."""
    import datetime as dt

    out = []
    for eid, user, sess, date, page, url, pids, price, old, amt, search in rows:
        try:
            received = dt.datetime.fromisoformat(date) + dt.timedelta(seconds=1)
        except (TypeError, ValueError):
            received = dt.datetime(2024, 1, 1)
        out.append((date, None, url, page, price, amt, user, sess, search, old, None, None, pids, eid, received))
    return spark.createDataFrame(out, RAW_SCHEMA)
