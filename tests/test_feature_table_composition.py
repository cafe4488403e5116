"""The wide feature table carries exactly the values each family's reference SQL states."""

from __future__ import annotations

import pytest

from clickfeatures import jobs
from clickfeatures.operators import cart, history, products, purchases, session

from compare import _eq, _norm, duck

FAMILIES = [
    session.CALENDAR_FEATURES_SQL, session.CART_SNAPSHOT_SQL, session.PAGE_SEQUENCE_SQL,
    session.SESSION_TIMING_SQL, session.TIME_SINCE_CART_PAGE_SQL, session.PAGE_TYPE_COUNTS_SQL,
    session.SEARCH_COUNT_SQL, session.CART_CHANGE_COUNTS_SQL, session.UNIQUE_PAGES_SQL,
    session.VIEWED_PRICE_STATS_SQL, session.VIEWED_DISCOUNT_RATE_SQL, session.CART_STATE_SQL,
    session.LABEL_SESSION_PURCHASE_SQL, cart.CART_ITEM_PRICES_SQL, cart.CART_DISCOUNTS_SQL,
    history.PREV_SESSION_SUMMARY_SQL, history.PREV_SESSION_PAGE_COUNTS_SQL,
    history.PREV_SESSION_VIEWED_ITEMS_SQL, history.USER_SESSION_HISTORY_SQL,
    history.TIME_SINCE_LAST_PURCHASE_SQL, history.ACTIVITY_SINCE_PURCHASE_SQL,
    history.CONVERSION_RATES_SQL, history.LABEL_PURCHASE_HORIZONS_SQL, history.TRAILING_PURCHASES_SQL,
    products.PRODUCT_SETS_SQL, purchases.PURCHASE_INTERVAL_STATS_SQL, purchases.PURCHASE_VALUE_STATS_SQL,
    purchases.TIME_TO_PURCHASE_STATS_SQL, purchases.EFFORT_BEFORE_PURCHASE_SQL,
]


@pytest.fixture(scope="module")
def wide(spark, sf001):
    pdf = jobs.clickstream_feature_table(spark, sf001).toPandas()
    return pdf.set_index("event_id")


@pytest.mark.parametrize("sql", FAMILIES, ids=lambda s: s.strip().splitlines()[-1][:40])
def test_wide_table_matches_family(wide, sf001, sql):
    ref = duck(sf001).execute(sql).fetchdf().set_index("event_id")
    assert sorted(ref.index) == sorted(wide.index)
    bad = []
    for col in ref.columns:
        for eid, want in ref[col].items():
            got = wide.at[eid, col]
            if not _eq(_norm(got), _norm(want)):
                bad.append((col, eid, got, want))
                break
    assert not bad, bad[:5]


def test_session_length_quantiles_within_rank_bounds(spark, sf001):
    from pyspark.sql import functions as F

    sessions = jobs.session_summary(spark, sf001).withColumn("day", F.to_date("start"))
    pages = {}
    for r in sessions.select("day", "pages").collect():
        pages.setdefault(r.day, []).append(r.pages)
    for r in jobs.approx_session_length_quantiles(spark, sf001).collect():
        values = sorted(pages[r.day])
        n = len(values)
        for q, got in [(0.5, r.median_pages), (0.9, r.p90_pages)]:
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got <= hi, (r.day, q, got, lo, hi)
