"""Running purchase statistics against plain recomputation, and on one very busy user."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from clickfeatures.functions.stats import RunningMedian, RunningWeighted
from clickfeatures.operators.purchases import purchase_stats


def weighted(values: list[float]) -> tuple[float, float]:
    weights = [(i + 1) ** 2 for i in range(len(values))]
    mean = sum(w * x for w, x in zip(weights, values)) / sum(weights)
    return mean, (sum(w * (x - mean) ** 2 for w, x in zip(weights, values)) / sum(weights)) ** 0.5


def test_running_values_equal_recomputed_ones():
    rng = random.Random(5)
    values = [rng.choice([0.0, 3.5, rng.uniform(-9, 1e6)]) for _ in range(300)]
    medians, moments = RunningMedian(), RunningWeighted()
    assert medians.add(None) is None and moments.add(None) == (0.0, 0.0)
    for n, value in enumerate(values, 1):
        assert medians.add(value) == pytest.approx(median(values[:n]))
        assert moments.add(value) == pytest.approx(weighted(values[:n]), abs=1e-6)


def test_equal_values_do_not_deviate():
    moments = RunningWeighted()
    assert {moments.add(0.1) for _ in range(1000)} == {(0.1, 0.0)}


def made_purchases(spark, users: dict[str, list[float]]):
    """Purchases made up for the test: each user's values, from which gaps and durations follow."""
    rows = [
        (user, f"s{i % 3}", i, i, i, i, float(values[i - 1] % 7) if i > 1 else None, values[i - 1], float(i % 5), i % 4, i % 11)
        for user, values in users.items()
        for i in range(1, len(values) + 1)
    ]
    return spark.createDataFrame(
        rows,
        "userid string, sessionid string, pos long, t long, event_seq long, purchase_seq long, gap_seconds double,"
        " value double, duration_seconds double, sessions_since long, pages_since long",
    )


def test_blocks_of_a_user_give_the_values_of_one_pass(spark):
    rng = random.Random(11)
    users = {
        "rising": [float(i) for i in range(300)],
        "falling": [float(-i) for i in range(300)],
        "equal": [4.5] * 300,
        "ties": [float(rng.choice([1, 2, 2, 2, 9])) for _ in range(257)],
        "any": [rng.uniform(-1e3, 1e6) for _ in range(301)],
        "": [1.0, 3.0],
    }
    p = made_purchases(spark, users)
    whole, cut = (
        {(r.userid, r.purchase_seq): r.asDict() for r in purchase_stats(p, block).collect()} for block in (1000, 16)
    )
    assert whole.keys() == cut.keys() and len(cut) == sum(map(len, users.values()))
    for key, row in whole.items():
        assert row.pop("sessionid") == cut[key].pop("sessionid") and row.pop("userid") == cut[key].pop("userid")
        assert cut[key] == pytest.approx(row, rel=1e-9, abs=1e-6), key
    for user, values in users.items():
        for n in range(1, len(values) + 1):
            assert cut[user, n]["median_value_purchases"] == pytest.approx(median(values[:n]))
            assert cut[user, n]["max_value_purchases"] == max(values[:n])


def test_a_user_with_very_many_purchases(spark):
    n = 100_000
    purchases = spark.range(1, n + 1).select(
        F.lit("").alias("userid"),
        F.lit("s").alias("sessionid"),
        F.col("id").alias("pos"),
        F.col("id").alias("t"),
        F.col("id").alias("event_seq"),
        F.col("id").alias("purchase_seq"),
        F.when(F.col("id") > 1, F.lit(2.0)).alias("gap_seconds"),
        F.col("id").cast("double").alias("value"),
        F.lit(1.0).alias("duration_seconds"),
        F.lit(1).cast("long").alias("sessions_since"),
        F.col("id").alias("pages_since"),
    )
    rows = {r.purchase_seq: r for r in purchase_stats(purchases).where(f"purchase_seq in (1, 2, {n})").collect()}
    assert [rows[k].median_value_purchases for k in (1, 2, n)] == [1.0, 1.5, (n + 1) / 2]
    assert [rows[k].mean_time_between_purchases for k in (1, 2, n)] == [0.0, 2.0, 2.0]
    assert [rows[k].std_time_between_purchases for k in (1, 2, n)] == [0.0, 0.0, 0.0]
    assert [rows[k].median_time_between_purchases for k in (1, 2, n)] == [0.0, 2.0, 2.0]
    assert rows[n].max_value_purchases == n and rows[n].last2_purchase_value == n - 1
