"""What each customer will spend in the next 30 days."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import MICROS_PER_DAY, amount, is_cart, is_purchase, is_view
from clickfeatures.functions.timeparse import parse_event_time

SPAN_DAYS = 30
#: Earlier spans that serve as examples, at most.
EXAMPLE_SPANS = 6
#: Periods before a span, in days, over which a user's activity is summed. Sums over the whole
#: history would mean something else at each date, since the log begins at one.
LOOK_BACK_DAYS = (7, 15, 30)


def activity_before(events: DataFrame, until: Column) -> tuple[DataFrame, list[str]]:
    """One row per user with an event before ``until``, and the names of the activity columns."""
    age = (until - F.unix_micros("date")) / F.lit(float(MICROS_PER_DAY))
    spent = F.when(is_purchase(), amount()).otherwise(F.lit(0.0))
    measures = {"events": F.lit(1.0), "spend": spent}
    measures |= {n: c.cast("double") for n, c in (("purchases", is_purchase()), ("views", is_view()), ("carts", is_cart()))}
    columns = {f"{n}_{days}": F.sum(F.when(age <= days, c).otherwise(0.0)) for n, c in measures.items() for days in LOOK_BACK_DAYS}
    columns["days_since_event"] = F.min(age)
    # Those who never bought stand far behind all buyers.
    columns["days_since_purchase"] = F.coalesce(F.min(F.when(is_purchase(), age)), F.lit(1e6))
    before = events.where(F.unix_micros("date") < until)
    return before.groupBy("userid").agg(*[c.alias(n) for n, c in columns.items()]), list(columns)


def spend_between(events: DataFrame, begin: Column, end: Column) -> DataFrame:
    """Per user with purchases from ``begin`` on and before ``end``, their summed amounts."""
    t = F.unix_micros("date")
    return events.where(is_purchase() & (t >= begin) & (t < end)).groupBy("userid").agg(F.sum(amount()).alias("spend"))


def customer_spend_forecast(events: DataFrame, as_of: str = "2026-05-02 00:00:00") -> DataFrame:
    """userid and expected_spend in the 30 days from ``as_of``, for each user seen before.

    A forest learns from earlier spans of 30 days what users with like activity
    went on to spend: from the latest one, and from those before it that the log
    reaches back far enough for. Forecasts are means of such spends and so never
    negative. No event from ``as_of`` on is read. Without any user in an earlier
    span there is nothing to learn from, and forecasts are 0.
    """
    end = F.unix_micros(parse_event_time(F.lit(as_of)))
    known = events.select(((end - F.min(F.unix_micros("date"))) / F.lit(MICROS_PER_DAY)).alias("days")).first()["days"] or 0
    spans = max(1, min(EXAMPLE_SPANS, int((known - max(LOOK_BACK_DAYS)) // SPAN_DAYS)))
    examples = None
    for back in range(1, spans + 1):
        begin = end - F.lit(back * SPAN_DAYS * MICROS_PER_DAY)
        users, names = activity_before(events, begin)
        spends = spend_between(events, begin, begin + F.lit(SPAN_DAYS * MICROS_PER_DAY))
        span = users.join(spends, "userid", "left").fillna(0.0, ["spend"])
        examples = span if examples is None else examples.unionByName(span)
    users, names = activity_before(events, end)
    examples = examples.persist()
    try:
        if examples.isEmpty():
            return users.select("userid", F.lit(0.0).alias("expected_spend"))
        forest = RandomForestRegressor(labelCol="spend", numTrees=60, maxDepth=6, minInstancesPerNode=10, seed=7)
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(examples)
    finally:
        examples.unpersist()
    return model.transform(users).select("userid", F.col("prediction").alias("expected_spend"))
