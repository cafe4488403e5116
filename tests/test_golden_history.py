"""The feature table over a 15-event history with hand-worked expected values."""

from __future__ import annotations

import json
import math

import pytest

from clickfeatures.plans import features
from clickfeatures.sources import clickstream

from fixtures import GOLDEN, raw_rows

# Expected values per event 1..15 (';' in the comments separates visits).
EXPECTED = {
    "session_length": [0, 30, 60, 120, 180, 0, 60, 120, 0, 60, 180, 240, 0, 60, 0],
    "time_elapsed_last_page": [-1, 30, 30, 60, 60, -1, 60, 60, -1, 60, 120, 60, -1, 60, -1],
    "time_elapsed_last_cart_add": [-1, -1, -1, 0, 60, 0, 0, 60, -1, -1, -1, -1, 0, 60, -1],
    "number_of_search_words": [0, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0],
    "nb_cart_add": [0, 0, 0, 1, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 0],
    "nb_cart_dec": [0, 0, 0, 0, 0, 0, 1, 1, 0, 0, 1, 2, 0, 0, 0],
    "number_of_unique_pages": [1, 2, 3, 4, 5, 1, 1, 2, 1, 2, 2, 3, 1, 2, 1],
    "avg_price_viewed_item": [0, 80, 65, 65, 65, 0, 0, 0, 60, 60, 60, 60, 0, 0, 0],
    "discount_rate_viewed_item": [0, 0.2, 0, 0, 0, 0, 0, 0, 0.4, 0, 0, 0, 0, 0, 0],
    "num_cart_item": [0, 0, 0, 2, 2, 2, 0, 0, 0, 0, 0, 0, 1, 1, 0],
    "avg_price_cart_item": [0, 0, 0, 65, 65, 50, 50, 50, 0, 0, 0, 0, 60, 60, 0],
    "max_price_cart_item": [0, 0, 0, 80, 80, 80, 80, 80, 0, 0, 0, 0, 60, 60, 0],
    "min_price_cart_item": [0, 0, 0, 50, 50, 0, 0, 0, 0, 0, 0, 0, 60, 60, 0],
    "avg_discount": [0, 0, 0, 0.133333, 0.133333, 0.2, 0.2, 0.2, 0, 0, 0, 0, 0.4, 0.4, 0],
    "discount_avg": [0, 0, 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0, 0, 0, 0, 0.4, 0.4, 0],
    "last_time_since": [-1, -1, -1, -1, -1, 169020, 169020, 169020, 435660, 435660, 435660, 435660,
                        1734780, 1734780, -1],
    "last_discount_rate_viewed_item": [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.4, 0.4, 0],
    "mean_session_length": [-1, -1, -1, -1, -1, 5, 5, 5, 4, 4, 4, 4, 4, 4, -1],
    "mean_success_rate": [-1, -1, -1, -1, -1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, 1, 1, -1],
    "time_since_last_purchase": [-1, -1, -1, -1, -1, 169020, 169080, 169140, 604800, 604860, 120, 60,
                                 1734840, 1734900, -1],
    "purchases_in_last_7_days": [0, 0, 0, 0, 0, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0],
    "money_spent_in_last_30_days": [0, 0, 0, 0, 0, 130, 130, 130, 130, 130, 130, 130, 210, 210, 0],
    "mean_time_between_purchases": [-1, -1, -1, -1, 0, 0, 0, 0, 0, 604860, 121068, 121068, 121068,
                                    1158531.43, -1],
    "std_time_between_purchases": [-1, -1, -1, -1, 0, 0, 0, 0, 0, 0, 241896, 241896, 241896, 786675.95, -1],
    "median_time_between_purchases": [-1, -1, -1, -1, 0, 0, 0, 0, 0, 604860, 302490, 302490, 302490,
                                      604860, -1],
    "current_time_diff_between_purchases": [-1, -1, -1, -1, 0, 169020, 169080, 169140, 604800, 0, 0, 60,
                                            1734840, 0, -1],
    "median_value_purchases": [-1, -1, -1, -1, 130, 130, 130, 130, 130, 95, 60, 60, 60, 60, -1],
    "last2_purchase_value": [-1, -1, -1, -1, -1, -1, -1, -1, -1, 130, 60, 60, 60, 20, -1],
    "buy_to_detail_rate": [-1, 0, 0, 0, 0.5, 0.5, 0.5, 0.5, 0.333333, 0.666667, 1, 1, 1, 1.333333, -1],
    "cartadd_to_detail_rate": [-1, 0, 0, 0.5, 0.5, 1, 1, 1, 0.666667, 0.666667, 0.666667, 0.666667, 1, 1,
                               -1],
    "last_duration_bf_buy": [-1, -1, -1, -1, 180, 180, 180, 180, 180, 60, 180, 180, 180, 60, -1],
    "last_num_sessions_bf_buy": [-1, -1, -1, -1, 1, 1, 1, 1, 1, 2, 0, 0, 0, 1, -1],
    "last_num_pageview_bf_buy": [-1, -1, -1, -1, 5, 5, 5, 5, 5, 5, 1, 1, 1, 3, -1],
    "num_sessions_after_buy": [1, 1, 1, 1, 1, 1, 1, 1, 2, 2, 0, 0, 1, 1, 1],
    "num_pageview_after_buy": [1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 1, 1, 2, 3, 1],
    "label_success_current_session": [1, 1, 1, 1, 1, 0, 0, 0, 1, 1, 1, 1, 1, 1, 0],
    "label_success_7_day": [0, 0, 0, 0, 0, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0],
    "label_success_14_day": [1, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0],
    "label_success_30_day": [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0],
}


@pytest.fixture(scope="module")
def table(spark):
    raw = raw_rows(spark, GOLDEN)
    rows = features.feature_table(clickstream.ingest(raw).events).collect()
    return {r["event_id"]: r for r in rows}


def test_schema_is_declared(table):
    row = next(iter(table.values()))
    assert list(row.asDict()) == [name for name, _ in features.FEATURE_COLUMNS]
    assert len(row) == 94


def test_one_row_per_event(table):
    assert sorted(table) == list(range(1, 16))


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_golden_column(table, column):
    got = [table[i][column] for i in range(1, 16)]
    want = EXPECTED[column]
    for i, (g, w) in enumerate(zip(got, want), start=1):
        assert math.isclose(g, w, rel_tol=1e-5, abs_tol=1e-6), f"{column} at event {i}: {g} != {w}"


def test_product_sets_are_sorted_compact_json(table):
    assert table[1]["viewed_products"] == "[]"
    assert table[3]["viewed_products"] == '["A","B"]'
    assert table[6]["cart_products"] == '["A","B","C"]'
    assert table[15]["cart_products"] == "[]"


def test_cart_add_wraparound_parity(spark):
    raw = raw_rows(spark, GOLDEN)
    rows = features.feature_table(clickstream.ingest(raw).events, cart_add_wraparound=True).collect()
    table = {r["event_id"]: r for r in rows}
    # Event 13 opens its visit on a cart page and is compared with event 14 (same amount): no addition.
    assert math.isclose(table[13]["cartadd_to_detail_rate"], 2 / 3, rel_tol=1e-5)
    assert math.isclose(table[14]["cartadd_to_detail_rate"], 2 / 3, rel_tol=1e-5)
    assert math.isclose(table[6]["cartadd_to_detail_rate"], 1.0, rel_tol=1e-5)


def test_set_sizes_count_the_products_of_the_lists(spark):
    events = clickstream.ingest(raw_rows(spark, GOLDEN)).events
    lists = {r.event_id: (len(json.loads(r.viewed_products)), len(json.loads(r.cart_products)))
             for r in features.feature_table(events).collect()}
    sizes = features.feature_table(events, product_sets="sizes")
    assert {r.event_id: (r.viewed_products, r.cart_products) for r in sizes.collect()} == lists
