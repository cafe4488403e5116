"""Properties of the feature table's physical plan and of its results."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from clickfeatures import jobs
from clickfeatures.operators import repair
from clickfeatures.plans import features


def _formatted_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_plan_never_pairs_rows_and_keeps_events_in_the_jvm(spark, sf001):
    plan = _formatted_plan(jobs.clickstream_feature_table(spark, sf001))
    for bad in ["MapInArrow", "FlatMapCoGroupsInArrow", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_every_feature_window_is_partitioned(spark, sf001):
    plan = _formatted_plan(jobs.clickstream_feature_table(spark, sf001))
    for block in re.findall(r"\(\d+\) Window\n.*?(?=\n\(\d+\) |\Z)", plan, flags=re.S):
        arguments = re.search(r"Arguments: (.*)", block).group(1)
        assert "], [userid" in arguments or ", [userid" in arguments, arguments[:200]


def test_no_window_holds_the_products_of_a_user(spark, sf001):
    plan = _formatted_plan(jobs.clickstream_feature_table(spark, sf001))
    held = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert held
    assert not [columns for columns in held if re.search(r"_(enter|here|list)_[vc]#", columns)]


def test_event_rows_are_not_shuffled_or_broadcast_after_ordering(spark, sf001):
    plan = _formatted_plan(jobs.clickstream_feature_table(spark, sf001))
    moved = re.findall(r"\(\d+\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert moved
    assert not [cols for cols in moved if "search_words" in cols]


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        a = jobs.clickstream_feature_table(spark, sf0001).collect()
        spark.conf.set(key, "11")
        b = jobs.clickstream_feature_table(spark, sf0001).collect()
    finally:
        spark.conf.set(key, old)
    assert sorted(a, key=lambda r: r.event_id) == sorted(b, key=lambda r: r.event_id)


def test_a_single_visit_feature_reads_its_columns_and_shuffles_once(spark, sf0001):
    plan = _formatted_plan(jobs.page_sequence(spark, sf0001))
    final = plan.split("== Initial Plan ==")[0]
    read = set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)))
    assert read == {"date", "page_type", "userid", "sessionid", "event_id"}
    assert "ExistingRDD" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange$", final, flags=re.M)) == 1


def test_a_history_feature_reads_its_columns_and_copies_no_events(spark, sf0001):
    plan = _formatted_plan(jobs.user_session_history(spark, sf0001))
    read = [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)]
    log = [columns for columns in read if "event_id" in columns]
    assert log and all(columns <= {"date", "userid", "sessionid", "event_id"} for columns in log)
    # What is stored has one row a visit and only the facts in use.
    stored = [columns for columns in read if "event_id" not in columns]
    assert stored and all(columns <= {"userid", "sessionid", "start_t", "pages", "purchases"} for columns in stored)
    assert "ExistingRDD" not in plan


def test_session_repair_never_reads_a_users_whole_history_in_one_window(spark, sf0001):
    plan = _formatted_plan(repair.repair_sessions(jobs.events(spark, sf0001)))
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[([^\]]*)\]\nArguments: (.*)", plan)
    by_event = [arguments for columns, arguments in windows if "event_id#" in columns]
    assert by_event and "unboundedfollowing" not in plan
    assert all(re.search(r"\], \[userid#\d+, _chunk#\d+L?\]", arguments) for arguments in by_event), by_event


def test_stored_events_leave_out_what_no_feature_reads(spark, sf0001):
    stored = features.prepare(jobs.raw_events(spark, sf0001), dedupe=True, materialize=False).ordered
    assert not {"referrer_url", "current_url", "product_category", "page_category", "received_at"} & set(stored.columns)
