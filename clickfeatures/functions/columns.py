"""Predicates and derived values over event rows.

Page types compare exactly: 'productDetail' is a view, 'cart' a cart event and
'success' a purchase; other spellings and null match none. A missing price or
amount counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfeatures.schema import CART, PAGE_TYPE_CODES, PURCHASE, VIEW

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _page_is(value: str) -> Column:
    return F.coalesce(F.col("page_type") == F.lit(value), F.lit(False))


def is_view() -> Column:
    return _page_is(VIEW)


def is_cart() -> Column:
    return _page_is(CART)


def is_purchase() -> Column:
    return _page_is(PURCHASE)


def amount() -> Column:
    """Cart total (order value on purchases), null as 0."""
    return F.coalesce(F.col("cart_amount"), F.lit(0.0))


def price() -> Column:
    """Shown product price, null as 0."""
    return F.coalesce(F.col("product_price"), F.lit(0.0))


def old_price() -> Column:
    """Price before discount; falls back to the price when null or 0."""
    old = F.col("old_product_price")
    return F.when(old.isNull() | (old == 0), price()).otherwise(old)


def view_discount() -> Column:
    """(old - price) / old of a priced view; 0 when the price is 0."""
    return F.when(price() != 0, (old_price() - price()) / old_price()).otherwise(F.lit(0.0))


def cart_items() -> Column:
    """Number of entries of product_id (repeats counted), 0 when null."""
    return F.when(F.col("product_id").isNull(), F.lit(0)).otherwise(F.size("product_id")).cast("long")


def page_type_code(col: Column | str = "page_type") -> Column:
    """Fixed integer code of a page type; 0 for any other text or null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for name, code in PAGE_TYPE_CODES.items():
        expr = (F.when(col == F.lit(name), F.lit(code)) if expr is None
                else expr.when(col == F.lit(name), F.lit(code)))
    return expr.otherwise(F.lit(0)).cast("long")


def seconds_between(later_micros: Column, earlier_micros: Column) -> Column:
    """Difference of two epoch-microsecond values in seconds, as a double."""
    return (later_micros - earlier_micros).cast("double") / F.lit(float(MICROS_PER_SECOND))


def utc_day(micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond value (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(micros: Column) -> Column:
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("long")


def utc_weekday(micros: Column) -> Column:
    """Monday 0 .. Sunday 6; 1970-01-01 was a Thursday (3)."""
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_DAY)) + F.lit(3), F.lit(7)).cast("long")


def output_name(col: Column) -> str:
    """The name a top-level aliased column expression will have."""
    return col._jc.toString().rsplit(" AS ", 1)[-1].strip("`")
