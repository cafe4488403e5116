"""Activity windows: runs of one user's events that each follow within 30 minutes of the last.

The same aggregation serves a stream, which reports each window once when
event time has passed its end, and a stored table, which also has the windows
still open and events that came after their window was reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import amount, is_purchase

# Spark joins events that lie exactly the gap apart; a microsecond less keeps them in two windows.
GAP = "30 minutes -1 microseconds"

# Event times arrive up to three days late; windows wait a day longer before they are reported.
LATENESS = "4 days"


def activity_windows(events: DataFrame) -> DataFrame:
    """The windows of de-duplicated events, with their purchases, cart events and latest cart amount."""
    in_cart = F.col("page_type") == "cart"
    latest_cart = F.max(F.when(in_cart, F.struct("date", "event_id", amount().alias("amount"))))
    return (
        events.groupBy("userid", F.session_window("date", GAP).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(is_purchase(), 1)).alias("purchases"),
            F.count(F.when(in_cart, 1)).alias("cart_events"),
            latest_cart.alias("cart"),
        )
        .select(
            "userid",
            F.col("w.start").alias("window_start"),
            (F.col("w.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("window_end"),
            "events",
            "purchases",
            "cart_events",
            F.col("cart.amount").alias("last_cart_amount"),
        )
    )


def closing_windows(events: DataFrame) -> DataFrame:
    """Windows of a stream of events, each once when event time has passed its end.

    Events dated over a day after their arrival are left to the stored table:
    they would close the windows of all users at once.
    """
    plausible = events.where(F.col("date") <= F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    return activity_windows(plausible.withWatermark("date", LATENESS))


def as_session_windows(windows: DataFrame) -> DataFrame:
    return windows.select("userid", "window_start", "window_end", "events", "purchases")


def as_cart_abandonment(windows: DataFrame) -> DataFrame:
    return windows.where("cart_events > 0 and purchases = 0").select(
        "userid", "window_start", "window_end", "cart_events", "last_cart_amount"
    )
