"""Splitting the log by whole users, and forecasts of customers' spend."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickfeatures import jobs
from clickfeatures.plans.forecast import customer_spend_forecast
from fixtures import GOLDEN, raw_rows


def balanced(users: list, parts: int) -> bool:
    """Parts of several users stay near the mean size, up to their smallest user."""
    mean = sum(r["rows"] for r in users) / parts
    held = [[r["rows"] for r in users if r["part"] == part] for part in range(1, parts + 1)]
    return all(len(rows) < 2 or sum(rows) <= 1.1 * mean + min(rows) for rows in held)


@pytest.fixture(scope="module")
def larger_log(spark, sf001):
    return jobs.events(spark, sf001.replace("sf0.01", "sf0.1")).persist()


def test_forecast_finds_the_customers_who_spend(larger_log):
    forecasts = customer_spend_forecast(larger_log).toPandas().set_index("userid")["expected_spend"]
    span = (F.col("date") >= "2026-05-02") & (F.col("date") < "2026-06-01") & (F.col("page_type") == "success")
    spent = larger_log.where(span).groupBy("userid").agg(F.sum("cart_amount").alias("spend")).toPandas()
    spent = spent.set_index("userid")["spend"].reindex(forecasts.index).fillna(0.0)
    assert len(forecasts) == larger_log.where("date < '2026-05-02'").select("userid").distinct().count()
    assert forecasts.notna().all() and (forecasts >= 0).all()
    top = forecasts.sort_values(ascending=False).index[: len(forecasts) // 5]
    assert spent[top].sum() >= 0.4 * spent.sum()
    assert forecasts.sum() == pytest.approx(spent.sum(), rel=0.4)


def test_forecast_ignores_later_events_and_needs_examples(spark):
    log = raw_rows(spark, GOLDEN).withColumn("date", F.to_timestamp("date"))
    first = customer_spend_forecast(log, "2024-01-02 12:00:00")
    assert {tuple(r) for r in first.collect()} == {("u1", 0.0), ("u2", 0.0)}
    whole, cut = (
        {tuple(r) for r in customer_spend_forecast(table, "2024-01-20 00:00:00").collect()}
        for table in (log, log.where("date < '2024-01-20'"))
    )
    assert whole == cut
