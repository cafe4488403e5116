"""Parsing, the purchase-gap math cases and edge semantics on small built inputs.

All users, visits, products and times below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickfeatures.operators import ordering, purchases
from clickfeatures.plans import features
from clickfeatures.sources import clickstream

from fixtures import raw_rows


@pytest.mark.parametrize(
    "text, micros",
    [
        ("2026-03-01 00:55:28.205997", 1772326528205997),
        ("2026-03-01 00:55:28", 1772326528000000),
        ("2026-03-01T00:55:28Z", 1772326528000000),
        ("2026-03-01T03:55:28.5+03:00", 1772326528500000),
        ("2026-02-28 23:55:28-01:00", 1772326528000000),
        ("", None),
        ("N/A", None),
        ("31/03/2026 12:00:00", None),
        ("2026-13-01 08:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("2026-02-29 00:00:00", None),
        ("2026-03-01 00:55:28.1234567", None),
        (None, None),
    ],
)
def test_event_time_parsing(spark, text, micros):
    from clickfeatures.functions.timeparse import parse_event_time

    df = spark.createDataFrame([(text,)], "d string")
    got = df.select(F.unix_micros(parse_event_time("d")).alias("m")).first()["m"]
    assert got == micros


def test_parsing_ignores_session_time_zone(spark):
    from clickfeatures.functions.timeparse import parse_event_time

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-03-01 00:55:28",)], "d string")
        assert df.select(F.unix_micros(parse_event_time("d"))).first()[0] == 1772326528000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _buys(spark, times, user="u"):
    rows = [(i + 1, user, "s", t, "success", "/ok", None, None, None, 10.0, None) for i, t in enumerate(times)]
    return ordering.order_events(clickstream.ingest(raw_rows(spark, rows)).events)


def test_gap_series_of_three_purchases(spark):
    p = purchases.purchases(_buys(spark, ["2024-01-01 12:00:00", "2024-01-01 12:00:30", "2024-01-01 12:02:00"]))
    rows = purchases.purchase_intervals(p).orderBy("purchase_seq").collect()
    assert [(r.purchase_seq, r.gap_seconds) for r in rows] == [(2, 30.0), (3, 90.0)]


def test_single_purchase_has_one_zero_gap(spark):
    p = purchases.purchases(_buys(spark, ["2024-01-01 12:00:00"]))
    rows = purchases.purchase_intervals(p).collect()
    assert [(r.purchase_seq, r.gap_seconds) for r in rows] == [(1, 0.0)]
    assert purchases.recency_weighted_mean(purchases.purchase_intervals(p)).first().weighted_mean == 0.0
    assert purchases.recency_weighted_std(purchases.purchase_intervals(p)).first().weighted_std == 0.0


def test_weighted_mean_and_deviation_of_zero_and_ten(spark):
    # Gaps 0 and 10: mean (1*0 + 4*10) / 5 = 8, deviation sqrt((64 + 4*4) / 5) = 4.
    p = purchases.purchases(_buys(spark, ["2024-01-01 12:00:00", "2024-01-01 12:00:00", "2024-01-01 12:00:10"]))
    gaps = purchases.purchase_intervals(p)
    assert math.isclose(purchases.recency_weighted_mean(gaps).first().weighted_mean, 8.0)
    assert math.isclose(purchases.recency_weighted_std(gaps).first().weighted_std, 4.0)


def test_equal_gaps_give_exactly_zero_deviation(spark):
    times = [f"2024-01-{d:02d} 00:00:00" for d in (1, 2, 3, 4, 5)]
    gaps = purchases.purchase_intervals(purchases.purchases(_buys(spark, times)))
    assert purchases.recency_weighted_std(gaps).first().weighted_std == 0.0


def _table(spark, rows):
    return {r.event_id: r for r in features.feature_table(clickstream.ingest(raw_rows(spark, rows)).events).collect()}


def test_visits_are_ordered_by_start_not_id(spark):
    rows = [
        (1, "u", "a", "2024-01-02 00:00:00", "main", "/", None, None, None, None, None),
        (2, "u", "b", "2024-01-01 00:00:00", "success", "/ok", None, None, None, 5.0, None),
    ]
    t = _table(spark, rows)
    assert t[2].num_user_sessions == 0 and t[1].num_user_sessions == 1
    assert t[1].time_since_last_purchase == 86400.0


def test_ties_in_time_give_the_same_output_on_any_input_order(spark):
    rows = [(i, "u", "s", "2024-01-01 00:00:00", "main", f"/{i}", None, None, None, None, None) for i in range(1, 6)]
    a = _table(spark, rows)
    b = _table(spark, list(reversed(rows)))
    assert {k: v.number_of_pages for k, v in a.items()} == {k: v.number_of_pages for k, v in b.items()}
    assert [a[i].number_of_pages for i in range(1, 6)] == [1, 2, 3, 4, 5]


def test_unknown_and_null_page_types_count_as_pages_only(spark):
    rows = [
        (1, "u", "s", "2024-01-01 00:00:00", "Cart ", "/", None, None, None, None, None),
        (2, "u", "s", "2024-01-01 00:00:01", None, "/", None, None, None, None, None),
        (3, "u", "s", "2024-01-01 00:00:02", "wishlist", "/", None, None, None, None, None),
    ]
    t = _table(spark, rows)
    assert t[3].number_of_pages == 3
    assert sum(t[3][f"nb_of_{n}"] for n in ["cart", "productDetail", "other", "main", "category", "success"]) == 0


def test_priced_view_without_old_price_has_no_discount(spark):
    rows = [(1, "u", "s", "2024-01-01 00:00:00", "productDetail", "/", ["p"], 20.0, None, None, None)]
    assert _table(spark, rows)[1].discount_rate_viewed_item == 0.0


def test_repeated_product_in_cart_counts_twice(spark):
    rows = [
        (1, "u", "s", "2024-01-01 00:00:00", "productDetail", "/p", ["p"], 10.0, 20.0, None, None),
        (2, "u", "s", "2024-01-01 00:00:01", "cart", "/c", ["p", "p", "q"], None, None, 30.0, None),
    ]
    r = _table(spark, rows)[2]
    assert r.num_cart_item == 3
    assert math.isclose(r.avg_discount, 1 - 20.0 / 40.0)
    assert math.isclose(r.discount_avg, (0.5 + 0.5 + 0.0) / 3)
    assert r.min_price_cart_item == 0.0


def test_horizon_labels_are_strict(spark):
    rows = [
        (1, "u", "a", "2024-01-01 00:00:00", "main", "/", None, None, None, None, None),
        (2, "u", "b", "2024-01-08 00:00:00", "success", "/ok", None, None, None, 1.0, None),
        (3, "u", "c", "2024-01-10 00:00:00.000001", "main", "/", None, None, None, None, None),
        (4, "u", "d", "2024-01-17 00:00:00", "success", "/ok", None, None, None, 1.0, None),
    ]
    t = _table(spark, rows)
    assert t[1].label_success_7_day == 0 and t[1].label_success_14_day == 1
    assert t[3].label_success_7_day == 1


def test_touching_visits_report_minus_one_gap(spark):
    rows = [
        (1, "u", "a", "2024-01-01 00:00:00", "main", "/", None, None, None, None, None),
        (2, "u", "a", "2024-01-01 00:10:00", "main", "/", None, None, None, None, None),
        (3, "u", "b", "2024-01-01 00:10:00", "main", "/", None, None, None, None, None),
    ]
    assert _table(spark, rows)[3].last_time_since == -1.0


def test_overlapping_visit_purchase_counts_in_trailing_window(spark):
    rows = [
        (1, "u", "a", "2024-01-01 00:00:00", "main", "/", None, None, None, None, None),
        (2, "u", "b", "2024-01-01 00:05:00", "main", "/", None, None, None, None, None),
        (3, "u", "a", "2024-01-01 00:10:00", "success", "/ok", None, None, None, 7.0, None),
    ]
    t = _table(spark, rows)
    assert t[2].purchases_in_last_7_days == 1 and t[2].money_spent_in_last_7_days == 7.0
    assert t[2].last_time_since < 0


def test_null_and_zero_ids(spark):
    rows = [
        (1, None, None, "2024-01-01 00:00:00", "main", "/", None, None, None, None, None),
        (2, "0", "s", "2024-01-01 00:00:00", "main", "/", None, None, None, None, None),
        (3, "u", "s", "not a time", "main", "/", None, None, None, None, None),
    ]
    ingested = clickstream.ingest(raw_rows(spark, rows))
    ev = {r.event_id: r for r in ingested.events.collect()}
    assert (ev[1].userid, ev[1].sessionid) == ("", "")
    assert ev[2].userid == "0"
    assert [(r.event_id, r.reason) for r in ingested.rejects.collect()] == [(3, "unreadable")]


def test_empty_input_keeps_the_schema(spark):
    raw = raw_rows(spark, [(1, "u", "s", "2024-01-01 00:00:00", "main", "/", None, None, None, None, None)])
    out = features.feature_table(clickstream.ingest(raw.limit(0)).events)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == [n for n, _ in features.FEATURE_COLUMNS]
