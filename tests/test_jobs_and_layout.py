"""Laws of the layout, file, estimate, model and streaming jobs over the test tables."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from clickfeatures import jobs
from clickfeatures.sources import clickstream
from clickfeatures.streaming import live

from compare import duck
from fixtures import raw_rows


def _parquet_files(path):
    return [p for p in glob.glob(os.path.join(path, "*.parquet"))]


def test_partition_balance_laws(spark, sf001):
    rows = {r.stage: r for r in jobs.partition_balance_report(spark, sf001).collect()}
    before, after = rows["before"], rows["after"]
    assert before.total_rows == after.total_rows == jobs.read_pageviews(spark, sf001).count()
    assert after.partitions == 200
    assert after.max_rows - after.min_rows <= before.partitions
    for r in (before, after):
        assert r.min_rows <= r.total_rows / r.partitions <= r.max_rows


def _csv_schema(df):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])


def test_daily_distinct_estimates_within_five_percent(spark, sf001):
    est = {r.day: r.users_estimate for r in jobs.approx_daily_distinct_users(spark, sf001).collect()}
    exact = {r.day: r.n for r in jobs.events(spark, sf001).groupBy(F.to_date("date").alias("day"))
             .agg(F.countDistinct("userid").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_gap_quantiles_within_rank_bounds(spark, sf001):
    gaps = sorted(r.gap_seconds for r in jobs.purchase_intervals(spark, sf001).collect())
    n = len(gaps)
    for r in jobs.approx_purchase_gap_quantiles(spark, sf001).collect():
        lo = gaps[max(0, int((r.quantile - 0.01) * n) - 1)]
        hi = gaps[min(n - 1, int((r.quantile + 0.01) * n))]
        assert lo <= r.gap_seconds <= hi


def test_distinct_products_estimates_within_five_percent(spark, sf001):
    est = {r.userid: r.products_estimate for r in jobs.approx_distinct_products_per_user(spark, sf001).collect()}
    exact = {
        r.userid: r.n
        for r in jobs.events(spark, sf001).filter("page_type = 'productDetail' AND size(product_id) > 0")
        .select("userid", F.explode("product_id").alias("p")).groupBy("userid")
        .agg(F.countDistinct("p").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[u] - n) <= 0.05 * n for u, n in exact.items())


def test_user_segments_cover_every_user(spark, sf001):
    seg = jobs.user_segments(spark, sf001)
    assert seg.count() == jobs.events(spark, sf001).select("userid").distinct().count()
    assert seg.select("segment").distinct().count() > 1


def test_backfill_adds_older_history(spark, sf001):
    main = jobs.clickstream_feature_table(spark, sf001)
    both = jobs.backfilled_feature_table(spark, sf001)
    assert both.count() > main.count()
    assert both.filter("event_id > 0").count() == main.count()


def test_late_merge_is_idempotent(spark, sf001):
    merged = jobs.late_delivery_merge(spark, sf001)
    assert merged.count() == merged.select("event_id").distinct().count()


def _chunks(spark, sf_dir, folder, parts):
    """Write the log as ``parts`` files in stored order; the last file repeats some earlier rows."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    raw = pq.read_table(jobs.table_path(sf_dir, "pageviews"))
    size = (raw.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = raw.slice(i * size, size)
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, raw.slice(0, size // 10)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_stream_ingest_survives_restarts_and_late_copies(spark, sf0001):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    source = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    paths = _chunks(spark, sf0001, staging, 4)
    for p in paths[:2]:
        shutil.copy(p, source)
    live.ingest_stream(spark, source, out)
    for p in paths[2:]:
        shutil.copy(p, source)
    live.ingest_stream(spark, source, out)
    got = live.ingest_stream(spark, source, out)
    expected = clickstream.ingest(jobs.read_pageviews(spark, sf0001)).events
    assert got.count() == got.select("event_id").distinct().count() == expected.count()
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == clickstream.ingest(jobs.read_pageviews(spark, sf0001)).rejects.count()


def test_stream_windows_match_batch_after_restarts(spark, sf0001):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    source = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    paths = _chunks(spark, sf0001, staging, 3)
    shutil.copy(paths[0], source)
    live.session_windows(spark, source, out)
    for p in paths[1:]:
        shutil.copy(p, source)
    got = live.session_windows(spark, source, out)
    con = duck(sf0001)
    want = con.execute(live.STREAM_SESSION_WINDOWS_SQL).fetchdf()
    assert got.count() == len(want)
    assert got.agg(F.sum("events")).first()[0] == int(want["events"].sum())


def _log_with_a_future_date(spark, folder):
    """Three files made up for the test: a date far in the future, then usual events and one that is weeks late."""
    rows = [
        [(1, "u", "2099-01-01 00:00:00", "home"), (2, "u", "2024-03-01 10:00:00", "cart")],
        [(3, "u", "2024-03-01 10:10:00", "home"), (4, "v", "2024-03-01 10:00:00", "cart"), (1, "u", "2099-01-01 00:00:00", "home")],
        [(5, "v", "2024-03-01 10:30:00", "cart"), (6, "u", "2024-02-01 09:00:00", "success"), (2, "u", "2024-03-01 10:00:00", "cart")],
    ]
    for i, part in enumerate(rows):
        raw = raw_rows(spark, [(e, user, "s", date, page, "/", None, None, None, 5.0, None) for e, user, date, page in part])
        raw = raw.withColumn("received_at", F.lit(f"2024-03-0{i + 1} 12:00:00").cast("timestamp"))
        raw.coalesce(1).write.mode("append").parquet(folder)


def test_streams_keep_events_after_a_future_date(spark, tmp_path):
    log = str(tmp_path / "log")
    _log_with_a_future_date(spark, log)
    ingested = live.ingest_stream(spark, log, str(tmp_path / "ingest"))
    assert sorted(r.event_id for r in ingested.collect()) == [1, 2, 3, 4, 5, 6]
    hourly = live.hourly_page_counts(spark, log, str(tmp_path / "hourly"))
    assert hourly.agg(F.sum("events")).first()[0] == 6
    totals = live.running_user_totals(spark, log, str(tmp_path / "totals"))
    assert {(r.userid, r.events, r.purchases) for r in totals.collect()} == {("u", 4, 1), ("v", 2, 0)}


def test_many_small_files_make_one_micro_batch(spark, tmp_path):
    _log_with_a_future_date(spark, str(tmp_path / "pageviews.parquet"))
    runs = {}
    for name, run in (("counted", live.running_user_totals), ("by size", partial(live.running_user_totals, files_per_batch=None))):
        out = str(tmp_path / name)
        found = run(spark, str(tmp_path / "pageviews.parquet"), out)
        rows = sorted((r.userid, r.events, r.purchases, r.revenue, r.last_seen) for r in found.collect())
        runs[name] = rows, len([b for b in os.listdir(os.path.join(out, "changes")) if b.startswith("batch_id=")])
    assert runs["counted"][0] == runs["by size"][0]
    assert (runs["counted"][1], runs["by size"][1]) == (3, 1)


def test_windows_keep_late_events_and_report_closed_ones_once(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "windows")
    _log_with_a_future_date(spark, log)
    for _ in range(2):
        found = live.session_windows(spark, log, out).collect()
        assert sorted((r.userid, str(r.window_start), str(r.window_end), r.events, r.purchases) for r in found) == [
            ("u", "2024-02-01 09:00:00", "2024-02-01 09:30:00", 1, 1),
            ("u", "2024-03-01 10:00:00", "2024-03-01 10:40:00", 2, 0),
            ("u", "2099-01-01 00:00:00", "2099-01-01 00:30:00", 1, 0),
            ("v", "2024-03-01 10:00:00", "2024-03-01 10:30:00", 1, 0),
            ("v", "2024-03-01 10:30:00", "2024-03-01 11:00:00", 1, 0),
        ]
        closed = spark.read.parquet(os.path.join(out, "closed")).collect()
        assert [(r.userid, str(r.window_start)) for r in closed] == [("u", "2024-02-01 09:00:00")]


def test_segments_read_the_log_once(spark, sf0001):
    segments = jobs.user_segments(spark, sf0001)
    assert segments.count() == jobs.events(spark, sf0001).select("userid").distinct().count()
    # The users are stored: clustering and its result don't go back to the log.
    assert segments.inputFiles() and not [f for f in segments.inputFiles() if "pageviews" in f or "/events-" in f]
