"""Features kept current: visits ordered by id, refresh after a late delivery, and live visits."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from clickfeatures import jobs
from clickfeatures.operators import history, ordering, purchases
from clickfeatures.plans import features
from clickfeatures.sources import clickstream
from clickfeatures.streaming import live

from compare import duck, mismatches
from fixtures import raw_rows

# Made up: the visit with the smaller id is the later one.
SWAPPED = [
    (1, "u", "b", "2024-01-01 10:00:00", "main", "/", None, None, None, None, None),
    (2, "u", "b", "2024-01-01 10:10:00", "success", "/ok", None, None, None, 10.0, None),
    (3, "u", "a", "2024-01-03 10:00:00", "success", "/ok", None, None, None, 30.0, None),
    (4, "u", "c", "2024-01-02 10:00:00", "main", "/", None, None, None, None, None),
]


def _events(spark, rows):
    return clickstream.ingest(raw_rows(spark, rows)).events


def test_visits_follow_their_ids(spark):
    table = features.feature_table(_events(spark, SWAPPED), session_order="session_id")
    rows = {r.event_id: r for r in table.collect()}
    assert [rows[i].num_user_sessions for i in (3, 1, 2, 4)] == [0, 1, 1, 2]
    # Visit b starts two days before visit a ends, which counts as its previous visit.
    assert rows[1].last_time_since == -2 * 86400 and rows[4].last_time_since == 86400 - 600
    assert (rows[1].purchases_in_last_7_days, rows[1].money_spent_in_last_7_days) == (1, 30.0)
    assert (rows[4].purchases_in_last_7_days, rows[4].money_spent_in_last_30_days) == (2, 40.0)
    assert rows[2].mean_value_purchases == 20.0 and rows[2].max_time_between_purchases == -2 * 86400 + 600
    assert (rows[3].label_success_7_day, rows[1].label_success_7_day) == (1, 0)


BY_ID = {
    "order": (ordering.ORDER_USER_SESSIONS_SQL, None),
    "summary": (history.PREV_SESSION_SUMMARY_SQL, None),
    "history": (history.USER_SESSION_HISTORY_SQL, None),
    "since": (history.TIME_SINCE_LAST_PURCHASE_SQL, None),
    "activity": (history.ACTIVITY_SINCE_PURCHASE_SQL, None),
    "horizons": (history.LABEL_PURCHASE_HORIZONS_SQL, None),
    "trailing": (history.TRAILING_PURCHASES_SQL, None),
    "values": (purchases.PURCHASE_VALUE_STATS_SQL, None),
    "effort": (purchases.EFFORT_BEFORE_PURCHASE_SQL, None),
}


@pytest.fixture(scope="module")
def by_id(spark, sf001):
    table = features.feature_table(jobs.raw_events(spark, sf001), dedupe=True, session_order="session_id", product_sets=False)
    order = ordering.order_events(jobs.raw_events(spark, sf001), dedupe=True, session_order="session_id")
    return table.persist(), order.withColumn("session_start", F.timestamp_micros("start_t"))


@pytest.mark.parametrize("name", BY_ID)
def test_order_by_id_matches_reference_sql(spark, sf001, by_id, name):
    con = duck(sf001)
    by_start = "ORDER BY start_t, sessionid) AS session_seq"
    sql = BY_ID[name][0]
    assert by_start in sql
    sql = sql.replace(by_start, "ORDER BY sessionid) AS session_seq")
    names = [c[0] for c in con.execute(f"DESCRIBE {sql}").fetchall()]
    got = by_id[1 if name == "order" else 0].select(*names)
    assert not mismatches(got, con, sql, ["event_id"])[2]


def _comparable(table):
    return {r.event_id: [round(x, 6) if isinstance(x, float) else x for x in r] for r in table.collect()}


@pytest.mark.parametrize("job", [
    jobs.feature_table_with_previous_cart,
    jobs.feature_table_by_session_id,
    jobs.backfilled_feature_table,
    jobs.feature_table_json_export,
])
def test_results_with_product_lists_are_stored_compactly(spark, sf0001, tmp_path, job):
    out = str(tmp_path / "rows")
    job(spark, sf0001).write.parquet(out)
    stored = glob.glob(f"{out}/part-*")
    assert stored and all(p.endswith(".zstd.parquet") for p in stored)


@pytest.mark.parametrize("files", [1, 5])
def test_live_visits_end_as_batch_features(spark, sf0001, tmp_path, files):
    raw = spark.read.parquet(os.path.join(sf0001, "pageviews.parquet"))
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    # Hashing spreads copies and late events over the files; the second half arrives after a stop.
    parts = raw.withColumn("part", F.pmod(F.xxhash64("event_id", "received_at", F.monotonically_increasing_id()), F.lit(files)))
    for half in (parts.where(F.col("part") < files // 2), parts.where(F.col("part") >= files // 2)):
        half.drop("part").repartition(max(1, files // 2)).write.mode("append").parquet(log)
        found = live.session_features(spark, log, out)
    table = features.feature_table(jobs.raw_events(spark, sf0001), dedupe=True, product_sets=False)
    last = table.groupBy("userid", "sessionid").agg(F.max(F.struct("date", "event_id")).alias("last"))
    expected = table.join(last.select("last.event_id"), "event_id").select(*found.columns)
    assert len(found.columns) == 35
    assert _comparable(found) == _comparable(expected)
