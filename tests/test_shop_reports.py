"""Reports on hand-worked logs that are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from clickfeatures.operators import repair
from clickfeatures.plans import attribution, baskets, recommendations
from clickfeatures.sources import clickstream

from fixtures import raw_rows


def _log(spark, rows):
    """Events a minute apart from (user, visit, page type, products[, referrer])."""
    start = dt.datetime(2026, 4, 1)
    table = [
        (i, user, visit, str(start + dt.timedelta(minutes=i)), page, "https://shop.example/x", products, None, None, 10.0, None)
        for i, (user, visit, page, products, *_) in enumerate(rows)
    ]
    events = clickstream.ingest(raw_rows(spark, table)).events
    sites = [(i, row[4]) for i, row in enumerate(rows) if len(row) > 4]
    referrers = spark.createDataFrame(sites, "event_id long, referrer_url string")
    return events.drop("referrer_url").join(referrers, "event_id", "left")


def test_baskets_and_lift(spark):
    log = _log(spark, [
        ("u", "1", "cart", ["a"]), ("u", "1", "cart", ["b", "a", None, "a"]), ("u", "1", "cart", []), ("u", "1", "success", None),
        ("u", "1", "success", None),  # no cart since the last purchase
        ("u", "1", "cart", ["c", "b"]), ("u", "1", "success", None), ("u", "1", "cart", ["z"]),
        ("v", "1", "cart", ["a", "b"]), ("v", "1", "cart", [None]), ("v", "1", "success", None),
        ("w", "1", "cart", ["a"]), ("w", "1", "success", None), ("w", "2", "success", None),
    ])
    assert sorted(r.products for r in baskets.baskets(log).collect()) == [["a"], ["a", "b"], ["b", "c"]]
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.products_bought_together(log).collect()}
    assert found == {("a", "b"): (1, 2, 2, 3 / 4), ("b", "c"): (1, 2, 1, 3 / 2)}


def test_purchases_are_credited_to_the_last_source(spark):
    log = _log(spark, [
        ("u", "1", "success", None),  # before any source
        ("u", "2", "main", None, "HTTPS://News.example?x"), ("u", "2", "success", None, "https://other.example/"),
        ("u", "3", "success", None, "https://shop.example/home"), ("u", "4", "success", None, "no address"),
        ("v", "1", "main", None, "https://mail.example#a"), ("v", "1", "success", None),
    ])
    found = {r.source: tuple(r)[1:] for r in attribution.traffic_source_attribution(log).collect()}
    assert found == {None: (3, 1, 10.0), "news.example": (1, 3, 30.0), "mail.example": (1, 1, 10.0)}


def test_lost_session_ids_are_found_across_days(spark):
    start, rows = dt.datetime(2026, 4, 1, 23, 0), []
    for minutes, visit in ((0, None), (20, "a"), (45, None), (70, None), (99, None), (128, "b"), (158, None), (187, None), (216, "c"), (300, None), (329, None)):
        rows.append((len(rows), "u", visit, str(start + dt.timedelta(minutes=minutes)), "main", "/", None, None, None, None, None))
    found = repair.repair_sessions(clickstream.ingest(raw_rows(spark, rows)).events).orderBy("event_id").collect()
    assert [r.sessionid for r in found] == ["a", "a", "a", "a", "a", "b", "c", "c", "c", "visit-9", "visit-9"]
    assert [r.event_id for r in found if not r.repaired] == [1, 5, 8]


def test_recommendations_follow_the_users_own_views(spark):
    rows = []
    for i in range(6):  # two circles of products, the second less common
        rows += [(f"x{i}", "1", "productDetail", [p]) for p in ("a", "b", "c")]
    for i in range(4):
        rows += [(f"y{i}", "1", "productDetail", [p]) for p in ("k", "l", "m")]
    rows += [("me", "1", "productDetail", ["k"]), ("me", "1", "productDetail", [None]), ("all", "1", "cart", ["a"])]
    rows += [("all", "1", "productDetail", [p]) for p in "abcklm"]
    found = recommendations.product_recommendations(_log(spark, rows), count=3).collect()
    by_user = {}
    for r in sorted(found, key=lambda r: (r.userid, r.rank)):
        by_user.setdefault(r.userid, []).append(r)
    assert {r.product_id for r in by_user["me"][:2]} == {"l", "m"}
    assert len(by_user["me"]) == 3 and by_user["me"][2].product_id in "abc"
    assert "all" not in by_user and set(by_user) == {"me", *(f"x{i}" for i in range(6)), *(f"y{i}" for i in range(4))}
    for own in by_user.values():
        assert [r.rank for r in own] == [1, 2, 3] and sorted((r.score for r in own), reverse=True) == [r.score for r in own]
    assert recommendations.product_recommendations(_log(spark, rows), before="2026-01-01 00:00:00").count() == 0


def test_pairs_of_users_and_products_hold_no_text(spark, monkeypatch):
    seen, find = [], recommendations.neighbours
    monkeypatch.setattr(recommendations, "neighbours", lambda views: seen.append(dict(views.dtypes)) or find(views))
    log = _log(spark, [(user, "1", "productDetail", [p]) for user in ("u", "v") for p in ("b", "a", "c")[: 2 + (user == "v")]])
    found = recommendations.product_recommendations(log).collect()
    assert [(r.userid, r.rank, r.product_id) for r in found] == [("u", 1, "c")]
    assert (seen[0]["userid"], seen[0]["product_id"]) == ("bigint", "bigint")
