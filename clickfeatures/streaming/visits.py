"""Each visit's features at its latest event, kept current while events stream in.

The state of a visit is the set of its events, reduced to what features need.
Copies of an event fall together in the set. A visit that gets new events is
put in time order again and goes through the same operators as in batch jobs,
so late events count at their place in time and results don't depend on the
order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import output_name
from clickfeatures.operators import ordering, session
from clickfeatures.operators.windows import SESSION_KEYS, whole_visit
from clickfeatures.plans.features import FEATURE_COLUMNS, finalize

_KINDS = dict(FEATURE_COLUMNS)
_FAMILIES = [
    session.calendar_columns,
    session.cart_snapshot_columns,
    session.page_sequence_columns,
    session.session_timing_columns,
    session.time_since_cart_page_columns,
    session.page_type_counts_columns,
    session.search_count_columns,
    session.cart_change_counts_columns,
    session.unique_pages_columns,
    session.viewed_price_stats_columns,
    session.viewed_discount_rate_columns,
    session.cart_state_columns,
]
_KEPT = ["event_id", "date", "page_type", "product_price", "old_product_price", "cart_amount", "product_id"]


def visits_with_events(events: DataFrame) -> DataFrame:
    """One row per visit with all its events so far, as a streaming aggregate."""
    # Of long texts a digest or the first letter is enough.
    texts = [F.md5("current_url").alias("current_url"), F.substring("search_words", 1, 1).alias("search_words")]
    return events.groupBy(*SESSION_KEYS).agg(F.collect_set(F.struct(*_KEPT, *texts)).alias("events"))


def latest_features(visits: DataFrame) -> DataFrame:
    """The features of each visit at its last event by (date, event_id)."""
    events = ordering.visit_events(visits.select(*SESSION_KEYS, F.inline("events")))
    events = session.with_new_url_flag(session.with_amount_change(events))
    computed = [c for family in _FAMILIES for c in family()]
    last = (F.col("pos") == F.max("pos").over(whole_visit())).alias("_last")
    found = {output_name(c) for c in computed}
    names = [*SESSION_KEYS, "event_id", "date", *(name for name in _KINDS if name in found)]
    table = finalize(events, [*computed, last], [(n, _KINDS[n]) for n in names] + [("_last", "boolean")])
    return table.where("_last").drop("_last")
