"""Column expressions shared by the jobs: time parsing, page-type predicates,
amounts and prices, UTC calendar fields and array statistics."""

from clickfeatures.functions.columns import (
    amount,
    cart_items,
    is_cart,
    is_purchase,
    is_view,
    old_price,
    page_type_code,
    price,
    seconds_between,
    utc_day,
    utc_hour,
    utc_weekday,
    view_discount,
)
from clickfeatures.functions.stats import sorted_median, weighted_mean, weighted_std
from clickfeatures.functions.timeparse import parse_event_time, time_reject_reason

__all__ = [
    "amount",
    "cart_items",
    "is_cart",
    "is_purchase",
    "is_view",
    "old_price",
    "page_type_code",
    "price",
    "seconds_between",
    "utc_day",
    "utc_hour",
    "utc_weekday",
    "view_discount",
    "sorted_median",
    "weighted_mean",
    "weighted_std",
    "parse_event_time",
    "time_reject_reason",
]
