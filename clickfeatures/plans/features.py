"""The per-event feature table: identifiers, 86 features and 4 purchase labels.

Feature families are ``DataFrame -> DataFrame`` steps applied in order to the
ordered events joined with their visit history; adding a family means adding
a step and its output columns. The plan shuffles the event table once by
visit; the visit, purchase and cart-entry tables are small side tables that
are joined on the visit key or carried forward inside the visit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.functions.columns import is_purchase, output_name
from clickfeatures.operators import cart, history, products, purchases, session
from clickfeatures.operators.attach import carry_marks
from clickfeatures.operators.ordering import SESSION_ORDERS, number_visits, order_events, visit_events
from clickfeatures.operators.scan import chunk_of
from clickfeatures.operators.windows import SESSION_KEYS
from clickfeatures.sources.storage import checkpoint_root, new_output_dir

FEATURE_COLUMNS = [
    ("event_id", "long"),
    ("date", "timestamp"),
    ("userid", "string"),
    ("sessionid", "string"),
    ("weekday", "long"),
    ("hour_of_day", "long"),
    ("cart_amount", "double"),
    ("number_of_products_in_cart", "long"),
    ("current_page_type", "string"),
    ("previous_page_type", "string"),
    ("first_page_type", "string"),
    ("number_of_pages", "long"),
    ("session_length", "double"),
    ("time_elapsed_last_page", "double"),
    ("time_elapsed_last_cart_add", "double"),
    ("nb_of_cart", "long"),
    ("nb_of_productDetail", "long"),
    ("nb_of_other", "long"),
    ("nb_of_main", "long"),
    ("nb_of_category", "long"),
    ("nb_of_success", "long"),
    ("number_of_search_words", "long"),
    ("nb_cart_add", "long"),
    ("nb_cart_dec", "long"),
    ("number_of_unique_pages", "long"),
    ("num_viewed_item", "long"),
    ("max_price_viewed_item", "double"),
    ("min_price_viewed_item", "double"),
    ("avg_price_viewed_item", "double"),
    ("total_price_viewed_item", "double"),
    ("current_price_viewed_item", "double"),
    ("discount_rate_viewed_item", "double"),
    ("num_cart_item", "long"),
    ("current_price_cart_item", "double"),
    ("avg_price_cart_item", "double"),
    ("max_price_cart_item", "double"),
    ("min_price_cart_item", "double"),
    ("avg_discount", "double"),
    ("discount_avg", "double"),
    ("last_first_page", "long"),
    ("last_last_page", "long"),
    ("last_num_viewed_pages", "long"),
    ("last_weekday", "long"),
    ("last_hour_of_day", "long"),
    ("last_session_length", "double"),
    ("last_time_since", "double"),
    ("last_nb_of_cart", "long"),
    ("last_nb_of_productDetail", "long"),
    ("last_nb_of_other", "long"),
    ("last_nb_of_main", "long"),
    ("last_nb_of_category", "long"),
    ("last_nb_of_success", "long"),
    ("last_num_viewed_item", "long"),
    ("last_max_price_viewed_item", "double"),
    ("last_min_price_viewed_item", "double"),
    ("last_avg_price_viewed_item", "double"),
    ("last_total_price_viewed_item", "double"),
    ("last_discount_rate_viewed_item", "double"),
    ("num_user_sessions", "long"),
    ("mean_session_length", "double"),
    ("mean_success_rate", "double"),
    ("time_since_last_purchase", "double"),
    ("purchases_in_last_7_days", "long"),
    ("purchases_in_last_30_days", "long"),
    ("money_spent_in_last_7_days", "double"),
    ("money_spent_in_last_30_days", "double"),
    ("viewed_products", "string"),
    ("cart_products", "string"),
    ("mean_time_between_purchases", "double"),
    ("median_time_between_purchases", "double"),
    ("std_time_between_purchases", "double"),
    ("max_time_between_purchases", "double"),
    ("current_time_diff_between_purchases", "double"),
    ("mean_value_purchases", "double"),
    ("median_value_purchases", "double"),
    ("max_value_purchases", "double"),
    ("last_purchase_value", "double"),
    ("last2_purchase_value", "double"),
    ("buy_to_detail_rate", "double"),
    ("cartadd_to_detail_rate", "double"),
    ("mean_duration_bf_buy", "double"),
    ("median_duration_bf_buy", "double"),
    ("mex_duration_bf_buy", "double"),
    ("last_duration_bf_buy", "double"),
    ("median_num_sessions_bf_buy", "double"),
    ("median_num_pageview_bf_buy", "double"),
    ("last_num_sessions_bf_buy", "long"),
    ("last_num_pageview_bf_buy", "long"),
    ("num_sessions_after_buy", "long"),
    ("num_pageview_after_buy", "long"),
    ("label_success_current_session", "long"),
    ("label_success_7_day", "long"),
    ("label_success_14_day", "long"),
    ("label_success_30_day", "long"),
]

LABEL_COLUMNS = [
    "label_success_current_session",
    "label_success_7_day",
    "label_success_14_day",
    "label_success_30_day",
]

SET_COLUMNS = ["viewed_products", "cart_products"]

ID_COLUMNS = ["event_id", "date", "userid", "sessionid"]


#: Columns of an event that no feature reads once its page is known to be new to the visit or not.
UNREAD_COLUMNS = ["referrer_url", "current_url", "product_category", "page_category", "received_at"]


class Prepared(NamedTuple):
    """Ordered events (materialized), their visit history, and the two joined."""

    events: DataFrame
    visits: DataFrame
    ordered: DataFrame
    partitions: int
    session_order: str = "start"


def checkpoint_keeping_partitioning(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` that keeps its hash partitioning.

    The checkpoint records the partitioning of the plan that produced it,
    which adaptive execution leaves unknown; that plan is therefore run
    with adaptive execution off (its partition count is fixed anyway), and
    the setting is restored afterwards. Writing a checkpoint runs a second
    job over its input, so the rows are persisted first and read from
    there.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        computed = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = computed.checkpoint(eager=True)
        computed.unpersist()
    finally:
        spark.conf.set(key, previous)
    return out


def prepare(events: DataFrame, dedupe: bool = False, materialize: bool = True,
            partitions: int | None = None, session_order: str = "start") -> Prepared:
    """Order the events, add per-event helpers, and build the visit history.

    With ``materialize`` the ordered events are written once with a reliable
    checkpoint to the session's checkpoint folder: every feature family
    reads them, and the checkpoint keeps their visit partitioning while
    cutting the lineage (a lost executor re-reads files instead of
    recomputing the shuffle).
    """
    if partitions is None:
        partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = session.with_new_url_flag(
        session.with_amount_change(
            order_events(events, dedupe=dedupe, partitions=partitions, session_order=session_order)
        )
    ).drop(*UNREAD_COLUMNS)
    if materialize:
        ordered = checkpoint_keeping_partitioning(ordered)
    visits = history.visit_history(history.visit_facts(ordered))
    if materialize:
        # Every family reads the visit history; writing it once keeps their
        # plans small (its chunked scans join their own inputs).
        visits = visits.checkpoint(eager=True)
    return Prepared(history.with_visit_history(ordered, visits), visits, ordered, partitions, session_order)


def history_features(events: DataFrame, columns: list, facts: list[str] = (), dedupe: bool = False,
                     trailing: bool = False) -> DataFrame:
    """event_id and ``columns``, for features of earlier and later visits that need no side table.

    The log is read twice, each time only the columns in use: once to reduce
    it to one row per visit with ``facts``, which is stored, and once to join
    the visits' history back. No copy of the events is written.
    """
    spark = events.sparkSession
    own = session.with_amount_change(visit_events(events, dedupe=dedupe))
    path = new_output_dir(spark, "visits")
    # Numbers are not known yet: a place in the user's history is kept as the place in the visit.
    unnumbered = own.withColumn("session_seq", F.lit(0)).withColumn("event_seq", F.col("pos"))
    history.visit_facts(unnumbered, list(facts)).drop("session_seq").write.parquet(path)
    visits = number_visits(spark.read.parquet(path), chunk_of(F.col("start_t")), SESSION_ORDERS["start"])
    if "last_buy_event_seq" in facts:
        visits = visits.withColumn("last_buy_event_seq", F.col("last_buy_event_seq") + F.col("pages_before"))
    scanned = history.visit_history(visits)
    if trailing:
        path = new_output_dir(spark, "numbered-visits")
        scanned.write.parquet(path)
        scanned = spark.read.parquet(path)
        buys = events.where(is_purchase())
        buys = buys.dropDuplicates(["event_id"]) if dedupe else buys
        buys = buys.withColumn("t", F.unix_micros("date")).join(scanned.select(*SESSION_KEYS, "session_seq"), SESSION_KEYS)
        scanned = scanned.join(history.trailing_purchases(buys, scanned), SESSION_KEYS)
    joined = history.join_to_events(own.drop("start_t"), scanned)
    return joined.withColumn("event_seq", F.col("pages_before") + F.col("pos")).select("event_id", *columns)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def purchase_tables(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """(marks, entering) for the purchase statistics.

    Purchases and their statistics are small next to the events and read
    several times, so each is stored once.
    """
    stats = _stored(purchases.purchase_stats(_stored(purchases.purchases(prep.ordered), "purchases")), "purchase-stats")
    return purchases.purchase_marks(stats), purchases.entering_stats(stats, prep.visits)


def with_product_lists(rows: DataFrame, prep: Prepared) -> DataFrame:
    """``rows`` joined with their visits' product lists, those with the most products first in each partition.

    A user's lists can take megabytes on every row. Parquet writers check what
    they hold only after a number of rows that they judge by the rows before;
    with the largest rows first they never hold more than they expect.
    """
    firsts = _stored(products.first_appearances(prep.ordered), "first-appearances")
    rows = history.join_to_events(rows, products.products_by_visit(firsts, prep.visits))
    # Spark drops a sort below a join unless something that depends on the order, like this id, stands between.
    rows = rows.sortWithinPartitions(F.desc("_products")).where(F.monotonically_increasing_id() >= 0).drop("_products")
    return history.join_to_events(rows, products.product_lists(prep.ordered, firsts))


def with_side_values(prep: Prepared, carts: bool = True, purchase: bool = True, product_sets: bool = True,
                     trailing: bool = True, previous_cart: bool = False, set_sizes: bool = False) -> DataFrame:
    """Ordered events joined with the visit-grain side values and carrying the in-visit marks.

    All visit-grain values (history, trailing purchases, entering purchase
    statistics and set sizes, previous cart) are joined into one visit
    table first, which is then joined once to the events on their
    partitioning key; all in-visit marks are carried in one window pass.
    Product lists can be large and join last.
    """
    visits = prep.visits
    latest = {}
    if trailing:
        by_time = prep.session_order == "start"
        trailing_of = history.trailing_purchases if by_time else history.trailing_purchases_in_any_order
        visits = visits.join(trailing_of(prep.ordered, prep.visits), SESSION_KEYS)
    if purchase:
        marks, entering = purchase_tables(prep)
        visits = visits.join(entering, SESSION_KEYS)
        latest["_here_p"] = marks
    if set_sizes:
        for kind in ("v", "c"):
            latest[f"_new_{kind}"], entering = products.set_sizes(prep.ordered, prep.visits, kind)
            visits = visits.join(entering, SESSION_KEYS)
    if previous_cart:
        visits = visits.join(cart.previous_visit_cart(prep.ordered, prep.visits), SESSION_KEYS)
    if carts:
        latest["_cart"] = cart.cart_marks(prep.ordered)
    df = history.with_visit_history(prep.ordered, visits)
    if latest:
        df = carry_marks(df, latest, partitions=prep.partitions)
    return with_product_lists(df, prep) if product_sets else df


def finalize(df: DataFrame, computed: list, columns=FEATURE_COLUMNS) -> DataFrame:
    """Select the declared columns in order, each cast to its declared type.

    ``computed`` are named expressions over ``df``; names not among them are
    taken from ``df`` as they are. Selecting all window expressions in one
    projection lets Catalyst evaluate those sharing a window in one pass.
    """
    by_name = {output_name(c): c for c in computed}
    return df.select(*[by_name.get(name, F.col(name)).cast(kind).alias(name) for name, kind in columns])


def all_feature_columns(cart_add_wraparound: bool = False) -> list:
    """Every family's named expressions but the product sets, over the output of ``with_side_values``."""
    families = [
        session.calendar_columns,
        session.cart_snapshot_columns,
        session.page_sequence_columns,
        session.session_timing_columns,
        session.time_since_cart_page_columns,
        session.page_type_counts_columns,
        session.search_count_columns,
        session.cart_change_counts_columns,
        session.unique_pages_columns,
        session.viewed_price_stats_columns,
        session.viewed_discount_rate_columns,
        session.cart_state_columns,
        cart.cart_item_prices_columns,
        history.prev_session_summary_columns,
        history.prev_session_page_counts_columns,
        history.prev_session_viewed_items_columns,
        history.user_session_history_columns,
        history.time_since_last_purchase_columns,
        purchases.purchase_stats_columns,
        history.conversion_rates_columns,
        history.activity_since_purchase_columns,
        session.label_session_purchase_columns,
        history.label_purchase_horizons_columns,
    ]
    cols = [c for family in families for c in family()]
    if cart_add_wraparound:
        rates = {output_name(c): c for c in history.conversion_rates_columns(cart_add_wraparound=True)}
        cols = [rates.get(output_name(c), c) for c in cols]
    return cols


def feature_table(events: DataFrame, product_sets: bool | str = True, previous_cart: bool = False,
                  dedupe: bool = False, cart_add_wraparound: bool = False, session_order: str = "start") -> DataFrame:
    """One row per event with all feature families and labels.

    ``product_sets`` can be turned off for very heavy users, whose sets grow
    with every distinct product, and ``"sizes"`` gives the number of products
    in place of their list; ``previous_cart`` adds the seven closing
    cart values of the previous visit as ``last_*`` columns. ``dedupe``
    accepts events that still hold repeated copies of an event_id.
    ``cart_add_wraparound`` counts cart additions as the source job did
    (a visit opening on a cart page is compared with its last event).
    ``session_order="session_id"`` orders a user's visits by their ids instead
    of their start, as the source job did.
    """
    prep = prepare(events, dedupe=dedupe, session_order=session_order)
    sizes = product_sets == "sizes"
    df = with_side_values(prep, product_sets=False, previous_cart=previous_cart, set_sizes=sizes)
    columns = [(name, "long" if sizes and name in SET_COLUMNS else kind) for name, kind in FEATURE_COLUMNS]
    if previous_cart:
        columns += [(c, "long" if c == "last_num_cart_item" else "double") for c in cart.PREV_CART_COLUMNS]
    names = [name for name, _ in columns if product_sets or name not in SET_COLUMNS]
    computed = all_feature_columns(cart_add_wraparound) + (products.set_sizes_columns() if sizes else [])
    if sizes or not product_sets:
        return finalize(df, computed, [c for c in columns if c[0] in names])
    # The lists join the finished rows, so that no sort or window of the other features holds them.
    rows = finalize(df, computed, [c for c in columns if c[0] not in SET_COLUMNS] + [("event_seq", "long")])
    rows = with_product_lists(rows, prep)
    return rows.withColumns({output_name(c): c for c in products.product_sets_columns()}).select(*names)
