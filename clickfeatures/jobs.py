"""Entry points: one function per job, taking a Spark session and the folder
holding the log's Parquet tables (``pageviews``, ``pageviews_late``,
``legacy_export``) and returns a DataFrame. Jobs on single events or visits and
the reports are lazy. Jobs that store tables (ingest, compaction, merges,
streams, features of a user's history) do so while the DataFrame is built,
under the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeatures.functions.columns import output_name
from clickfeatures.operators import cart, history, ordering, products, purchases, repair, session
from clickfeatures.plans import (
    attribution,
    baskets,
    customers,
    drift,
    estimates,
    features,
    forecast,
    models,
    recommendations,
    refresh,
    reports,
    searches,
)
from clickfeatures.schema import COUNTED_PAGE_TYPES, EVENT_COLUMNS
from clickfeatures.sources import backfill, clickstream, legacy, merge
from clickfeatures.sources import files as files_layout
from clickfeatures.sources.storage import large_row_reader, large_row_session, new_output_dir
from clickfeatures.streaming import live


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.read_table(spark, table_path(data_dir, "pageviews"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested event table of the main log (lazy)."""
    return clickstream.ingest(read_pageviews(spark, data_dir)).events


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs under the session's checkpoint folder."""
    return new_output_dir(spark, name)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable events of the main log with repeated copies still in.

    For jobs that shuffle by visit anyway: copies are dropped inside that
    shuffle (``ordering.order_events(dedupe=True)``), saving a shuffle by event_id.
    """
    return clickstream.ingest(read_pageviews(spark, data_dir), dedup=False).events


def _visit_features(spark, data_dir, columns):
    """Event-keyed output of feature families that look at the event's own visit only (lazy)."""
    ordered = ordering.visit_events(raw_events(spark, data_dir), dedupe=True)
    df = session.with_new_url_flag(session.with_amount_change(ordered))
    return df.select("event_id", *columns)


def _event_features(spark, data_dir, columns, **sides):
    """Event-keyed output of some feature families over the main log."""
    prep = features.prepare(raw_events(spark, data_dir), dedupe=True)
    flags = dict(carts=False, purchase=False, product_sets=False, trailing=False)
    flags.update(sides)
    df = features.with_side_values(prep, **flags)
    return df.select("event_id", *columns)


def _history_features(spark, data_dir, columns, facts=(), trailing=False):
    """Event-keyed output of features of other visits, from the columns and visit ``facts`` that they use."""
    return features.history_features(raw_events(spark, data_dir), columns, facts, dedupe=True, trailing=trailing)


# --- ingestion and cleaning -------------------------------------------------

def clickstream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the main log, write events and rejects as Parquet, return the events."""
    out = work_dir(spark, "events")
    ingested = clickstream.ingest(read_pageviews(spark, data_dir))
    ingested.events.write.parquet(os.path.join(out, "events"))
    ingested.rejects.write.parquet(os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "events"))


def event_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.ingest(read_pageviews(spark, data_dir)).rejects


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.normalize_event_time(read_pageviews(spark, data_dir))


def dedup_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "pageviews-dedup")
    clickstream.dedup_pageviews(read_pageviews(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


# --- ordering and in-visit features -----------------------------------------

def order_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.order_user_sessions(raw_events(spark, data_dir), dedupe=True)


def event_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).select("event_id", "date", "userid", "sessionid")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = events(spark, data_dir).withColumn("t", F.unix_micros("date"))
    return ev.select("event_id", *session.calendar_columns())


def cart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).select("event_id", *session.cart_snapshot_columns())


def encode_page_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickfeatures.functions.columns import page_type_code

    return events(spark, data_dir).select("event_id", "page_type", page_type_code().alias("page_type_code"))


def page_sequence(spark, data_dir):
    return _visit_features(spark, data_dir, session.page_sequence_columns())


def session_timing(spark, data_dir):
    return _visit_features(spark, data_dir, session.session_timing_columns())


def time_since_cart_page(spark, data_dir):
    return _visit_features(spark, data_dir, session.time_since_cart_page_columns())


def page_type_counts(spark, data_dir):
    return _visit_features(spark, data_dir, session.page_type_counts_columns())


def search_count(spark, data_dir):
    return _visit_features(spark, data_dir, session.search_count_columns())


def cart_change_counts(spark, data_dir):
    return _visit_features(spark, data_dir, session.cart_change_counts_columns())


def unique_pages(spark, data_dir):
    return _visit_features(spark, data_dir, session.unique_pages_columns())


def viewed_price_stats(spark, data_dir):
    return _visit_features(spark, data_dir, session.viewed_price_stats_columns())


def viewed_discount_rate(spark, data_dir):
    return events(spark, data_dir).select("event_id", *session.viewed_discount_rate_columns())


def cart_state(spark, data_dir):
    return _visit_features(spark, data_dir, session.cart_state_columns())


def label_session_purchase(spark, data_dir):
    return _visit_features(spark, data_dir, session.label_session_purchase_columns())


# --- history features --------------------------------------------------------

def prev_session_summary(spark, data_dir):
    facts = ["first_code", "last_code", "end_t"]
    return _history_features(spark, data_dir, history.prev_session_summary_columns(), facts)


def prev_session_page_counts(spark, data_dir):
    facts = [f"n_{name}" for name in COUNTED_PAGE_TYPES]
    return _history_features(spark, data_dir, history.prev_session_page_counts_columns(), facts)


def prev_session_viewed_items(spark, data_dir):
    facts = ["views", "view_max", "view_min", "view_avg", "view_sum", "last_view_discount"]
    return _history_features(spark, data_dir, history.prev_session_viewed_items_columns(), facts)


def user_session_history(spark, data_dir):
    return _history_features(spark, data_dir, history.user_session_history_columns(), ["purchases"])


def time_since_last_purchase(spark, data_dir):
    return _history_features(spark, data_dir, history.time_since_last_purchase_columns(), ["last_buy_t"])


def activity_since_purchase(spark, data_dir):
    facts = ["purchases", "last_buy_event_seq"]
    return _history_features(spark, data_dir, history.activity_since_purchase_columns(), facts)


def conversion_rates(spark, data_dir):
    return _history_features(spark, data_dir, history.conversion_rates_columns(), ["views", "purchases", "cart_adds"])


def label_purchase_horizons(spark, data_dir):
    return _history_features(spark, data_dir, history.label_purchase_horizons_columns(), ["first_buy_t"])


def trailing_purchases(spark, data_dir):
    return _history_features(spark, data_dir, history.TRAILING_COLUMNS, trailing=True)


def product_sets(spark, data_dir):
    return _event_features(large_row_session(spark), data_dir, products.product_sets_columns(), product_sets=True)


def cart_item_prices(spark, data_dir):
    return _event_features(spark, data_dir, cart.cart_item_prices_columns()[:2], carts=True)


def cart_discounts(spark, data_dir):
    return _event_features(spark, data_dir, cart.cart_item_prices_columns()[2:], carts=True)


def prev_session_cart(spark, data_dir):
    return _event_features(spark, data_dir, cart.PREV_CART_COLUMNS, previous_cart=True)


# --- purchase grain ------------------------------------------------------------

def _purchase_view(spark, data_dir, names):
    cols = [c for c in purchases.purchase_stats_columns() if output_name(c) in names]
    return _event_features(spark, data_dir, cols, purchase=True)


def purchase_interval_stats(spark, data_dir):
    return _purchase_view(spark, data_dir, [
        "mean_time_between_purchases", "median_time_between_purchases", "std_time_between_purchases",
        "max_time_between_purchases", "current_time_diff_between_purchases"])


def purchase_value_stats(spark, data_dir):
    return _purchase_view(spark, data_dir, [
        "mean_value_purchases", "median_value_purchases", "max_value_purchases", "last_purchase_value",
        "last2_purchase_value"])


def time_to_purchase_stats(spark, data_dir):
    return _purchase_view(spark, data_dir, [
        "mean_duration_bf_buy", "median_duration_bf_buy", "mex_duration_bf_buy", "last_duration_bf_buy"])


def effort_before_purchase(spark, data_dir):
    return _purchase_view(spark, data_dir, [
        "median_num_sessions_bf_buy", "median_num_pageview_bf_buy", "last_num_sessions_bf_buy",
        "last_num_pageview_bf_buy"])


def _purchase_table(spark, data_dir):
    return purchases.purchases(ordering.order_events(raw_events(spark, data_dir), dedupe=True))


def purchase_intervals(spark, data_dir):
    return purchases.purchase_intervals(_purchase_table(spark, data_dir))


def recency_weighted_mean(spark, data_dir):
    return purchases.recency_weighted_mean(purchases.purchase_intervals(_purchase_table(spark, data_dir)))


def recency_weighted_std(spark, data_dir):
    return purchases.recency_weighted_std(purchases.purchase_intervals(_purchase_table(spark, data_dir)))


# --- the wide table -------------------------------------------------------------

def clickstream_feature_table(spark, data_dir):
    """The 93-column feature table (plus event_id) over the main log."""
    return features.feature_table(raw_events(large_row_session(spark), data_dir), dedupe=True)


def feature_table_with_previous_cart(spark, data_dir):
    """The feature table with the closing cart of the user's previous visit, for models that use abandoned carts."""
    return features.feature_table(raw_events(large_row_session(spark), data_dir), dedupe=True, previous_cart=True)


def feature_table_by_session_id(spark, data_dir):
    """The feature table with each user's visits ordered by session id, for logs whose ids sort by time."""
    return features.feature_table(
        raw_events(large_row_session(spark), data_dir), dedupe=True, session_order="session_id"
    )


def late_delivery_feature_refresh(spark, data_dir):
    """Stores the main log's features, merges the later delivery, and refreshes the users whom it touches."""
    out = work_dir(spark, "features-refreshed")
    table, rejects, store = (os.path.join(out, name) for name in ("events", "rejects", "features"))
    events(spark, data_dir).write.parquet(table)
    refresh.refresh_features(spark, spark.read.parquet(table), store)
    late = clickstream.read_table(spark, table_path(data_dir, "pageviews_late"))
    return refresh.refresh_features(spark, merge.merge_delivery(spark, table, late, rejects), store)


def feature_table_csv_round_trip(spark, data_dir):
    """Writes the feature table as compressed CSV files with headers, one a task, and returns it as read back."""
    table, out = clickstream_feature_table(spark, data_dir), new_output_dir(spark, "feature-csv")
    files_layout.write_feature_csv(table, out, files=None, compressed=True)
    return files_layout.read_feature_csv(large_row_reader(spark), out, table.schema)


def feature_table_json_export(spark, data_dir):
    """Writes the feature table as compressed JSON lines, a time as UTC text, and returns the lines."""
    out = new_output_dir(spark, "feature-json")
    files_layout.write_feature_json(clickstream_feature_table(spark, data_dir), out, compressed=True)
    return large_row_reader(spark).read.options(**files_layout.READ_ZSTD).text(out)


# --- reports ----------------------------------------------------------------------

def session_summary(spark, data_dir):
    return reports.session_summary(events(spark, data_dir))


def purchase_history(spark, data_dir):
    return reports.purchase_history(ordering.order_events(raw_events(spark, data_dir), dedupe=True))


def user_purchase_profile(spark, data_dir):
    return reports.user_purchase_profile(events(spark, data_dir))


def daily_funnel(spark, data_dir):
    return reports.daily_funnel(events(spark, data_dir))


def landing_page_conversion(spark, data_dir):
    return reports.landing_page_conversion(reports.session_summary(events(spark, data_dir)))


def cart_abandonment(spark, data_dir):
    return reports.cart_abandonment(events(spark, data_dir))


def product_engagement(spark, data_dir):
    return reports.product_engagement(events(spark, data_dir))


def top_products_per_category(spark, data_dir):
    return reports.top_products_per_category(events(spark, data_dir))


def search_term_counts(spark, data_dir):
    return reports.search_term_counts(events(spark, data_dir))


def hourly_weekday_traffic(spark, data_dir):
    return reports.hourly_weekday_traffic(events(spark, data_dir))


def repeat_purchase_cohorts(spark, data_dir):
    return reports.repeat_purchase_cohorts(events(spark, data_dir))


def label_prevalence(spark, data_dir):
    labels = [*session.label_session_purchase_columns(), *history.label_purchase_horizons_columns()]
    labelled = _history_features(spark, data_dir, ["t", *labels], ["first_buy_t"])
    return reports.label_prevalence(labelled)


def input_quality_report(spark, data_dir):
    return reports.input_quality_report(read_pageviews(spark, data_dir))


def page_type_audit(spark, data_dir):
    return reports.page_type_audit(events(spark, data_dir))


def overlapping_sessions(spark, data_dir):
    return reports.overlapping_sessions(reports.session_summary(events(spark, data_dir)))


def top_users_by_events(spark, data_dir):
    return reports.top_users_by_events(events(spark, data_dir))


def late_arrival_report(spark, data_dir):
    return reports.late_arrival_report(events(spark, data_dir))


def products_bought_together(spark, data_dir):
    return baskets.products_bought_together(events(spark, data_dir))


def traffic_source_attribution(spark, data_dir):
    return attribution.traffic_source_attribution(events(spark, data_dir))


def product_recommendations(spark, data_dir):
    return recommendations.product_recommendations(events(spark, data_dir))


def discount_effect(spark, data_dir):
    return baskets.discount_effect(events(spark, data_dir))


def missing_session_repair(spark, data_dir):
    """Stores the events with repaired session ids; returns each event's id after repair."""
    out = work_dir(spark, "events-repaired")
    repair.repair_sessions(events(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("event_id", "userid", "sessionid", "repaired")


def purchase_training_sets(spark, data_dir):
    """Stores the feature table's training, validation and test rows; returns each row's set and label."""
    out = work_dir(spark, "training-sets")
    files_layout.write_parts(models.training_sets(clickstream_feature_table(spark, data_dir)), out, "dataset", parts=3)
    return spark.read.parquet(out).select("event_id", "dataset", "label_success_7_day")


def automated_traffic_filter(spark, data_dir):
    """Stores the events of people and of automated users apart; returns each user's page rhythm."""
    out = work_dir(spark, "traffic")
    table, found = events(spark, data_dir), os.path.join(out, "users")
    customers.page_rhythm(table).write.parquet(found)
    users = spark.read.parquet(found)
    robots = users.where("automated").select("userid")
    table.join(robots, "userid", "left_anti").select(*EVENT_COLUMNS).write.parquet(os.path.join(out, "events"))
    table.join(robots, "userid", "left_semi").select(*EVENT_COLUMNS).write.parquet(os.path.join(out, "automated"))
    return users


def customer_lapse_classes(spark, data_dir):
    return customers.customer_lapse_classes(events(spark, data_dir), _purchase_table(spark, data_dir))


def search_outcomes(spark, data_dir):
    return searches.search_outcomes(events(spark, data_dir))


def feature_drift_report(spark, data_dir):
    """The drift of every model feature; the table is stored once, since its columns are read in several passes."""
    out = work_dir(spark, "features-for-drift")
    features.feature_table(raw_events(spark, data_dir), dedupe=True, product_sets=False).write.parquet(out)
    table = spark.read.parquet(out)
    kinds = {n: k for n, k in table.dtypes if n not in (*features.ID_COLUMNS, *features.LABEL_COLUMNS)}
    return drift.feature_drift(
        table, [n for n, k in kinds.items() if k != "string"], [n for n, k in kinds.items() if k == "string"]
    )


# --- estimates ----------------------------------------------------------------------

def approx_daily_distinct_users(spark, data_dir):
    return estimates.approx_daily_distinct_users(events(spark, data_dir))


def approx_purchase_gap_quantiles(spark, data_dir):
    return estimates.approx_purchase_gap_quantiles(purchases.purchase_intervals(_purchase_table(spark, data_dir)))


def approx_session_length_quantiles(spark, data_dir):
    return estimates.approx_session_length_quantiles(reports.session_summary(events(spark, data_dir)))


def approx_top_products(spark, data_dir):
    return estimates.approx_top_products(events(spark, data_dir))


def approx_distinct_products_per_user(spark, data_dir):
    return estimates.approx_distinct_products_per_user(events(spark, data_dir))


# --- layout, older export and later deliveries -----------------------------------------

def parquet_compaction(spark, data_dir, files: int = 13, exact: bool = False):
    """Rewrite the main log as at most ``files`` Parquet files; return the written rows."""
    out = work_dir(spark, "pageviews-compacted")
    files_layout.compact_parquet(read_pageviews(spark, data_dir), out, files=files, exact=exact)
    return spark.read.parquet(out)


def partition_balance_report(spark, data_dir):
    return files_layout.partition_balance_report(spark, read_pageviews(spark, data_dir))


def whole_user_log_split(spark, data_dir, parts: int = 13):
    """Store the main log in parts of whole users, for feature jobs that run part by part; return each user's part."""
    out = work_dir(spark, "pageviews-by-user")
    files_layout.split_by_user(read_pageviews(spark, data_dir), out, parts)
    users = spark.read.parquet(out).groupBy(F.coalesce("userid", F.lit("")).alias("userid"), F.col("part").cast("long"))
    return users.agg(F.count(F.lit(1)).alias("rows")).select("userid", "part", "rows")


def read_legacy_export(spark, data_dir):
    return clickstream.read_table(spark, table_path(data_dir, "legacy_export"))


def legacy_export_normalize(spark, data_dir):
    """Normalize the older export; write rows and rejects as Parquet; return the rows."""
    out = work_dir(spark, "legacy")
    normalized = legacy.normalize_legacy_export(read_legacy_export(spark, data_dir))
    normalized.rows.write.parquet(os.path.join(out, "rows"))
    normalized.rejects.write.parquet(os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "rows"))


def late_delivery_merge(spark, data_dir):
    """Store the main log's events, then upsert the later delivery into them (twice: idempotent)."""
    out = work_dir(spark, "events-merged")
    table, rejects = os.path.join(out, "events"), os.path.join(out, "rejects")
    ingested = clickstream.ingest(read_pageviews(spark, data_dir))
    ingested.events.write.parquet(table)
    ingested.rejects.write.parquet(rejects)
    late = clickstream.read_table(spark, table_path(data_dir, "pageviews_late"))
    merge.merge_delivery(spark, table, late, rejects)
    return merge.merge_delivery(spark, table, late, rejects)


# --- models, segments and the backfilled table --------------------------------------

def _model_tables(spark, data_dir):
    """The feature table, and that of the events the models may learn from; models use only the sizes of product sets."""
    raw = raw_events(spark, data_dir)
    return tuple(features.feature_table(log, dedupe=True, product_sets="sizes") for log in (raw, models.before_cutoff(raw)))


def purchase_propensity_model(spark, data_dir):
    return models.purchase_propensity_model(*_model_tables(spark, data_dir))


def session_purchase_model(spark, data_dir):
    return models.session_purchase_model(*_model_tables(spark, data_dir))


def customer_spend_forecast(spark, data_dir):
    return forecast.customer_spend_forecast(events(spark, data_dir))


def user_segments(spark, data_dir):
    path = work_dir(spark, "events-for-segments")
    columns = ["event_id", "userid", "sessionid", "date", "page_type", "cart_amount", "product_id"]
    events(spark, data_dir).select(*columns).write.parquet(path)
    ev = spark.read.parquet(path)
    entries = ev.filter(F.col("page_type").isin("productDetail", "cart"))
    activity = ev.groupBy("userid").agg(
        F.sum(F.when(F.col("page_type") == "productDetail", 1).otherwise(0)).alias("views"),
        F.sum(F.when(F.col("page_type") == "cart", 1).otherwise(0)).alias("carts"),
    ).join(
        entries.select("userid", F.explode("product_id").alias("pid")).groupBy("userid")
        .agg(estimates.distinct_estimate("pid").alias("distinct_products")),
        "userid", "left",
    )
    return models.user_segments(reports.user_purchase_profile(ev), activity)


def backfilled_feature_table(spark, data_dir):
    """The feature table over the older export and the main log together."""
    spark = large_row_session(spark)
    main = clickstream.ingest(read_pageviews(spark, data_dir), dedup=False).events
    older = backfill.legacy_events(legacy.normalize_legacy_export(read_legacy_export(spark, data_dir)).rows)
    return features.feature_table(main.unionByName(older), dedupe=True)


# --- streams ---------------------------------------------------------------------------

def _stream(spark, data_dir, run, name):
    """The stream's result after the whole log, in micro-batches by size, since a log can have any number of files."""
    return run(spark, table_path(data_dir, "pageviews"), work_dir(spark, name), files_per_batch=None)


def stream_ingest_restart(spark, data_dir):
    return _stream(spark, data_dir, live.ingest_stream, "stream-ingest")


def stream_hourly_page_counts(spark, data_dir):
    return _stream(spark, data_dir, live.hourly_page_counts, "stream-hourly")


def stream_session_windows(spark, data_dir):
    return _stream(spark, data_dir, live.session_windows, "stream-windows")


def stream_running_user_totals(spark, data_dir):
    return _stream(spark, data_dir, live.running_user_totals, "stream-totals")


def stream_session_features(spark, data_dir):
    return _stream(spark, data_dir, live.session_features, "stream-features")


def stream_cart_abandonment(spark, data_dir):
    return _stream(spark, data_dir, live.cart_abandonment, "stream-abandonment")
