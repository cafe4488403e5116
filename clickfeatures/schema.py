"""Column names, vocabularies and declared output types of the event data."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw log's fixed positional layout: the first 13 columns, in order.
SOURCE_COLUMNS = [
    "date",
    "referrer_url",
    "current_url",
    "page_type",
    "product_price",
    "cart_amount",
    "userid",
    "sessionid",
    "search_words",
    "old_product_price",
    "product_category",
    "page_category",
    "product_id",
]

# Columns added to the main log at ingestion time.
INGEST_COLUMNS = ["event_id", "received_at"]

# Integer codes of the known page types, in the source's documented order.
# Any other text (other case, stray spaces, unknown names) and null map to 0.
PAGE_TYPE_CODES = {
    "cart": 1,
    "productDetail": 2,
    "other": 3,
    "main": 4,
    "category": 5,
    "success": 6,
    "register": 7,
}

# The six page types that get running and per-session counters ('register' has none).
COUNTED_PAGE_TYPES = ["cart", "productDetail", "other", "main", "category", "success"]

VIEW = "productDetail"
CART = "cart"
PURCHASE = "success"

# Length of one packed product id in the older export.
PACKED_ID_LENGTH = 36

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("date", T.TimestampType()),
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
        T.StructField("received_at", T.TimestampType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
