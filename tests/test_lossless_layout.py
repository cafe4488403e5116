"""No row is lost or mixed up by compaction, ids of export rows, CSV and long purchase lists (rows made up for the tests)."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from clickfeatures.functions import stats
from clickfeatures.plans import features
from clickfeatures.sources import clickstream

from fixtures import raw_rows


def test_weighted_deviation_of_a_long_list(spark):
    values = [float(i % 17) for i in range(20_000)]
    weights = [(i + 1.0) ** 2 for i in range(len(values))]
    mean = sum(w * x for w, x in zip(weights, values)) / sum(weights)
    expected = (sum(w * (x - mean) ** 2 for w, x in zip(weights, values)) / sum(weights)) ** 0.5
    found = spark.range(1).select(stats.weighted_std(F.transform(F.sequence(F.lit(0), F.lit(19_999)), lambda i: (i % 17).cast("double"))))
    assert found.first()[0] == pytest.approx(expected)


def test_rows_with_the_longest_product_lists_come_first(spark):
    # Made up: each of 40 visits views one product more, so that later visits have longer lists.
    rows = [(i, "u", f"s{i:02}", f"2024-01-{1 + i // 2:02} {i % 2:02}:00:00", "productDetail", "/", [f"p{i}"], 1.0, None, None, None)
            for i in range(40)]
    table = features.feature_table(clickstream.ingest(raw_rows(spark, rows)).events)
    parts = {}
    for r in table.select(F.spark_partition_id().alias("part"), F.json_array_length("viewed_products").alias("n")).collect():
        parts.setdefault(r.part, []).append(r.n)
    assert sorted(n for part in parts.values() for n in part) == list(range(1, 41))
    assert max(map(len, parts.values())) > 2 and all(part == sorted(part, reverse=True) for part in parts.values())
