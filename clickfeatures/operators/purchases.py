"""Purchase-grain features: gaps, values, time into visit and effort per purchase.

A user's purchases (page type exactly 'success') are numbered by history
order. Statistics "so far" are running windows over a user's purchases,
which is a small table next to the events. Each event then takes the
statistics of its latest purchase so far: those of earlier visits arrive
through the visit table, those of its own visit are carried forward inside
the visit (``attach.carry_marks``), so the event table is never
re-partitioned by user.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickfeatures.functions.columns import amount, is_purchase, seconds_between
from clickfeatures.functions.stats import RunningMedian, RunningWeighted
from clickfeatures.operators.medians import middle_values, trimmed_middle
from clickfeatures.operators.ordering import ORDERED_EVENTS_SQL
from clickfeatures.operators.scan import chunk_of_visit, scan_visits
from clickfeatures.operators.windows import SESSION_KEYS

STAT_COLUMNS = [
    "mean_time_between_purchases",
    "median_time_between_purchases",
    "std_time_between_purchases",
    "max_time_between_purchases",
    "mean_value_purchases",
    "median_value_purchases",
    "max_value_purchases",
    "last_purchase_value",
    "last2_purchase_value",
    "mean_duration_bf_buy",
    "median_duration_bf_buy",
    "mex_duration_bf_buy",
    "last_duration_bf_buy",
    "median_num_sessions_bf_buy",
    "median_num_pageview_bf_buy",
    "last_num_sessions_bf_buy",
    "last_num_pageview_bf_buy",
]

#: Running medians, each with the purchase column that it is taken of.
MEDIANS = {
    "median_time_between_purchases": "gap_seconds",
    "median_value_purchases": "last_purchase_value",
    "median_duration_bf_buy": "last_duration_bf_buy",
    "median_num_sessions_bf_buy": "last_num_sessions_bf_buy",
    "median_num_pageview_bf_buy": "last_num_pageview_bf_buy",
}
#: All columns that the pass over ordered purchases adds.
IN_PASS = ["mean_time_between_purchases", "std_time_between_purchases", *MEDIANS]


#: Purchases of a user that one task takes; a user with more is spread over several.
BLOCK_PURCHASES = 1 << 16
#: Events of a user's history whose purchases are numbered in one task.
CHUNK_EVENTS = 1 << 17


def purchases(ordered: DataFrame) -> DataFrame:
    """One row per purchase with purchase_seq, value, gap, duration and effort."""
    p = ordered.filter(is_purchase()).select(
        *SESSION_KEYS, "event_id", "date", "t", "pos", "session_seq", "event_seq", "start_t",
        amount().alias("value"), F.floor(F.col("event_seq") / F.lit(CHUNK_EVENTS)).alias("_chunk"),
        F.lit(1).cast("long").alias("_one"),
    )
    scanned = scan_visits(
        p, order=["_chunk", "event_seq"], lags=["t", "session_seq", "event_seq"], prior_sums=["_one"]
    )
    return scanned.select(
        *[c for c in p.columns if c not in ("_chunk", "_one")],
        (F.col("before__one") + 1).cast("long").alias("purchase_seq"),
        seconds_between(F.col("t"), F.col("lag_t")).alias("gap_seconds"),
        seconds_between(F.col("t"), F.col("start_t")).alias("duration_seconds"),
        (F.col("session_seq") - F.coalesce("lag_session_seq", F.lit(0))).cast("long").alias("sessions_since"),
        (F.col("event_seq") - F.coalesce("lag_event_seq", F.lit(0))).cast("long").alias("pages_since"),
    )


def _with_running(rows: pa.RecordBatch | pa.Table, statistics: Iterator[tuple]) -> list[pa.Array]:
    """The rows' columns and those of IN_PASS."""
    added = [pa.array(column, pa.float64()) for column in zip(*statistics)] or [pa.array([], pa.float64())] * len(IN_PASS)
    return [*rows.columns, *added]


def _first_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds MEDIANS and the weighted gap statistics to purchases that come user by user, in history order."""
    user, started = None, False
    for batch in batches:
        inputs = [batch.column(name).to_pylist() for name in ("userid", "gap_seconds", *MEDIANS.values())]
        rows = []
        for name, gap, *values in zip(*inputs):
            if not started or name != user:
                user, started = name, True
                gaps, medians = RunningWeighted(), [RunningMedian() for _ in MEDIANS]
            rows.append((*gaps.add(gap), *(median.add(value) for median, value in zip(medians, values))))
        yield pa.RecordBatch.from_arrays(_with_running(batch, rows), [*batch.schema.names, *IN_PASS])


def _later_block(rows: pa.Table, middle: pa.Table) -> pa.Table:
    """The same for a later block of one user, from the middle values and gap sums of the earlier blocks."""
    rows = rows.sort_by("event_seq")
    before = rows.column("_earlier_gaps")[0].as_py()
    rows = rows.drop_columns(["block", "_earlier_gaps"])
    found = middle.to_pylist()
    medians = []
    for which in range(len(MEDIANS)):
        own = [r for r in found if r["which"] == which]
        below, count = min(r["below"] for r in own), own[0]["count"]
        values, below = trimmed_middle([(r["value"], r["n"]) for r in own], below, count, rows.num_rows)
        medians.append(RunningMedian(values, below, count))
    gaps = RunningWeighted(**before)
    inputs = zip(*[rows.column(name).to_pylist() for name in ("gap_seconds", *MEDIANS.values())])
    added = [(*gaps.add(gap), *(m.add(v) for m, v in zip(medians, values))) for gap, *values in inputs]
    return pa.Table.from_arrays(_with_running(rows, added), [*rows.schema.names, *IN_PASS])


def _earlier_gaps(p: DataFrame) -> DataFrame:
    """Per user and block, what RunningWeighted needs to take up after the user's gaps in earlier blocks."""
    block = Window.partitionBy("userid", "block")
    gaps = _gap_weights(p.where(F.col("gap_seconds").isNotNull()))
    gaps = gaps.withColumn("_mean", F.sum(F.col("_w") * F.col("gap_seconds")).over(block) / F.sum("_w").over(block))
    own = gaps.groupBy("userid", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_w").alias("w"),
        F.first("_mean").alias("mean"),
        F.sum(F.col("_w") * (F.col("gap_seconds") - F.col("_mean")) ** 2).alias("squares"),
    )
    earlier = Window.partitionBy("userid").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.sum("w").over(earlier)
    own = own.select("*", weight.alias("w0"), (F.sum(F.col("w") * F.col("mean")).over(earlier) / weight).alias("mean0"))
    # Joining two groups adds the squares between their means.
    between = F.col("w") * F.col("w0") / (F.col("w") + F.col("w0")) * (F.col("mean") - F.col("mean0")) ** 2
    own = own.withColumn("squares", F.col("squares") + F.coalesce(between, F.lit(0.0)))
    return own.select(
        "userid",
        "block",
        F.struct(
            F.sum("n").over(earlier).alias("n"),
            F.col("w0").alias("weight"),
            F.col("mean0").alias("mean"),
            F.sum("squares").over(earlier).alias("squares"),
        ).alias("_earlier_gaps"),
    )


def purchase_stats(p: DataFrame, block_purchases: int = BLOCK_PURCHASES) -> DataFrame:
    """Running statistics over each user's purchases so far, one row per purchase.

    A user's purchases are cut into blocks. Maxima and plain means are scans
    over them. Exact medians and the weighted deviation come from one pass over
    a block's ordered purchases; a block after the first starts from the middle
    values and sums of those before, so it needs none of their tasks' results.
    """
    p = p.withColumn("block", F.floor((F.col("purchase_seq") - 1) / F.lit(block_purchases)).cast("long"))
    scanned = scan_visits(
        p,
        order=["block", "event_seq"],
        lags=["value"],
        prior_sums=["value", "duration_seconds"],
        prior_max=["gap_seconds", "value", "duration_seconds"],
        chunk="block",
    )
    s = scanned.select(
        *SESSION_KEYS,
        "pos",
        "t",
        "event_seq",
        "purchase_seq",
        "gap_seconds",
        "block",
        # With one purchase there is no gap yet, which reads as 0.
        F.coalesce(F.greatest("max_gap_seconds", "gap_seconds"), F.lit(0.0)).alias("max_time_between_purchases"),
        ((F.col("before_value") + F.col("value")) / F.col("purchase_seq")).alias("mean_value_purchases"),
        F.greatest("max_value", "value").alias("max_value_purchases"),
        F.col("value").alias("last_purchase_value"),
        F.coalesce(F.col("lag_value"), F.lit(-1.0)).alias("last2_purchase_value"),
        ((F.col("before_duration_seconds") + F.col("duration_seconds")) / F.col("purchase_seq")).alias("mean_duration_bf_buy"),
        F.greatest("max_duration_seconds", "duration_seconds").alias("mex_duration_bf_buy"),
        F.col("duration_seconds").alias("last_duration_bf_buy"),
        F.col("sessions_since").alias("last_num_sessions_bf_buy"),
        F.col("pages_since").alias("last_num_pageview_bf_buy"),
    )
    first = s.where(F.col("block") == 0).drop("block")
    schema = StructType([*first.schema.fields, *(StructField(name, DoubleType()) for name in IN_PASS)])
    passed = first.repartition("userid").sortWithinPartitions("userid", "event_seq").mapInArrow(_first_blocks, schema)
    busy = p.where(F.col("block") > 0).select("userid").distinct()
    if not busy.isEmpty():
        theirs = s.join(busy, "userid", "left_semi")
        middle = middle_values(theirs, list(MEDIANS.values()), block_purchases)
        later = theirs.where(F.col("block") > 0).join(_earlier_gaps(theirs), ["userid", "block"])
        passed = passed.union(
            later.groupBy("userid", "block")
            .cogroup(middle.groupBy("userid", "block"))
            .applyInArrow(_later_block, schema)
        )
    return passed.select(
        *SESSION_KEYS,
        "pos",
        "t",
        "purchase_seq",
        *[
            F.coalesce(c, F.lit(0.0)).alias(c) if c == "median_time_between_purchases" else F.col(c)
            for c in STAT_COLUMNS
        ],
    )


def purchase_marks(stats: DataFrame) -> DataFrame:
    """Marks for ``attach.carry_marks``: each purchase's statistics and time."""
    return stats.select(*SESSION_KEYS, "pos", F.struct(*STAT_COLUMNS, "t").alias("v"))


def entering_stats(stats: DataFrame, visits: DataFrame) -> DataFrame:
    """Per visit, the statistics of the user's latest purchase in earlier visits (``_enter_p``)."""
    closing = stats.groupBy(*SESSION_KEYS).agg(
        F.max_by(F.struct(*STAT_COLUMNS, "t"), F.col("pos")).alias("_closing")
    )
    per_visit = visits.select(*SESSION_KEYS, "session_seq", chunk_of_visit().alias("_chunk")).join(
        closing, SESSION_KEYS, "left"
    )
    return scan_visits(per_visit, order=["_chunk", "session_seq"], prior_last=["_closing"]).select(
        *SESSION_KEYS, F.col("last__closing").alias("_enter_p")
    )


def purchase_stats_columns() -> list:
    """The latest purchase's statistics so far (-1 before any purchase).

    Needs ``_here_p`` (carried inside the visit) and ``_enter_p`` (visit grain).
    """
    latest = F.coalesce(F.col("_here_p"), F.col("_enter_p"))
    cols = []
    for c in STAT_COLUMNS:
        kind = "long" if c in ("last_num_sessions_bf_buy", "last_num_pageview_bf_buy") else "double"
        cols.append(F.coalesce(latest[c].cast(kind), F.lit(-1).cast(kind)).alias(c))
    cols.append(
        F.when(latest.isNull(), F.lit(-1.0))
        .otherwise(seconds_between(F.col("t"), latest["t"]))
        .alias("current_time_diff_between_purchases")
    )
    return cols


def purchase_intervals(p: DataFrame) -> DataFrame:
    """Per user the gaps between consecutive purchases; one 0 gap for a single purchase."""
    n = F.count(F.lit(1)).over(Window.partitionBy("userid"))
    return (
        p.withColumn("_n", n)
        .filter((F.col("purchase_seq") >= 2) | (F.col("_n") == 1))
        .select("userid", "purchase_seq", F.coalesce(F.col("gap_seconds"), F.lit(0.0)).alias("gap_seconds"))
    )


def _gap_weights(intervals: DataFrame) -> DataFrame:
    # The i-th gap of a user (i = 1 the oldest) is purchase_seq - 1, or 1 for the lone 0 gap.
    i = F.greatest(F.col("purchase_seq") - 1, F.lit(1)).cast("double")
    return intervals.withColumn("_w", i * i)


def recency_weighted_mean(intervals: DataFrame) -> DataFrame:
    """Per user sum(i^2 x_i) / sum(i^2) as a grouped aggregate (partial aggregation applies)."""
    return (
        _gap_weights(intervals)
        .groupBy("userid")
        .agg((F.sum(F.col("_w") * F.col("gap_seconds")) / F.sum("_w")).alias("weighted_mean"))
    )


def recency_weighted_std(intervals: DataFrame) -> DataFrame:
    """Per user weighted population deviation, in two passes: the mean, then centred squares."""
    weighted = _gap_weights(intervals)
    means = recency_weighted_mean(intervals)
    return (
        weighted.join(means, "userid")
        .groupBy("userid")
        .agg(
            F.sqrt(
                F.sum(F.col("_w") * (F.col("gap_seconds") - F.col("weighted_mean")) ** 2) / F.sum("_w")
            ).alias("weighted_std")
        )
    )


# Reference SQL (DuckDB). Purchase statistics "so far" are computed by pairing
# each purchase with all earlier ones of the user (fine for a reference), then
# attached to events with an ASOF join on the latest purchase so far.
_PURCHASES_SQL = """,
pb AS (
  SELECT userid, sessionid, event_id, t, session_seq, event_seq, amt AS value, (t - start_t) / 1e6 AS dur,
    row_number() OVER w AS k,
    (t - lag(t) OVER w) / 1e6 AS gap,
    session_seq - coalesce(lag(session_seq) OVER w, 0) AS ss,
    event_seq - coalesce(lag(event_seq) OVER w, 0) AS ps,
    lag(amt) OVER w AS prev_value
  FROM o WHERE is_buy WINDOW w AS (PARTITION BY userid ORDER BY event_seq)
),
pairs AS (
  SELECT a.userid, a.k, b.k AS j, b.gap, b.value, b.dur, b.ss, b.ps
  FROM pb a JOIN pb b ON a.userid = b.userid AND b.k <= a.k
),
gm AS (
  SELECT userid, k, CASE WHEN k = 1 THEN 0 ELSE sum((j - 1) * (j - 1) * gap) FILTER (WHERE j >= 2)
                      / sum((j - 1) * (j - 1)) FILTER (WHERE j >= 2) END AS m,
    CASE WHEN k = 1 THEN 0 ELSE median(gap) FILTER (WHERE j >= 2) END AS med,
    CASE WHEN k = 1 THEN 0 ELSE max(gap) FILTER (WHERE j >= 2) END AS mx,
    avg(value) AS mv, median(value) AS medv, max(value) AS maxv,
    avg(dur) AS md, median(dur) AS medd, max(dur) AS maxd,
    median(ss) AS meds, median(ps) AS medp
  FROM pairs GROUP BY userid, k
),
gs AS (
  SELECT p.userid, p.k, CASE WHEN p.k = 1 THEN 0 ELSE
    sqrt(sum((p.j - 1) * (p.j - 1) * (p.gap - g.m) * (p.gap - g.m)) FILTER (WHERE p.j >= 2)
         / sum((p.j - 1) * (p.j - 1)) FILTER (WHERE p.j >= 2)) END AS sd
  FROM pairs p JOIN gm g USING (userid, k) GROUP BY p.userid, p.k
),
st AS (
  SELECT pb.userid, pb.event_seq, pb.t AS pt, gm.*, gs.sd, pb.value, coalesce(pb.prev_value, -1) AS prev_value, pb.dur,
    pb.ss, pb.ps
  FROM pb JOIN gm USING (userid, k) JOIN gs USING (userid, k)
),
ea AS (
  SELECT o.event_id, o.t, st.* EXCLUDE (userid, event_seq)
  FROM o ASOF LEFT JOIN st ON o.userid = st.userid AND o.event_seq >= st.event_seq
)
"""

PURCHASE_INTERVAL_STATS_SQL = ORDERED_EVENTS_SQL + _PURCHASES_SQL + """
SELECT event_id, coalesce(m, -1) AS mean_time_between_purchases, coalesce(med, -1) AS median_time_between_purchases,
  coalesce(sd, -1) AS std_time_between_purchases, coalesce(mx, -1) AS max_time_between_purchases,
  coalesce((t - pt) / 1e6, -1) AS current_time_diff_between_purchases
FROM ea
"""

PURCHASE_VALUE_STATS_SQL = ORDERED_EVENTS_SQL + _PURCHASES_SQL + """
SELECT event_id, coalesce(mv, -1) AS mean_value_purchases, coalesce(medv, -1) AS median_value_purchases,
  coalesce(maxv, -1) AS max_value_purchases, coalesce(value, -1) AS last_purchase_value,
  coalesce(prev_value, -1) AS last2_purchase_value
FROM ea
"""

TIME_TO_PURCHASE_STATS_SQL = ORDERED_EVENTS_SQL + _PURCHASES_SQL + """
SELECT event_id, coalesce(md, -1) AS mean_duration_bf_buy, coalesce(medd, -1) AS median_duration_bf_buy,
  coalesce(maxd, -1) AS mex_duration_bf_buy, coalesce(dur, -1) AS last_duration_bf_buy
FROM ea
"""

EFFORT_BEFORE_PURCHASE_SQL = ORDERED_EVENTS_SQL + _PURCHASES_SQL + """
SELECT event_id, coalesce(meds, -1) AS median_num_sessions_bf_buy, coalesce(medp, -1) AS median_num_pageview_bf_buy,
  CAST(coalesce(ss, -1) AS BIGINT) AS last_num_sessions_bf_buy, CAST(coalesce(ps, -1) AS BIGINT) AS last_num_pageview_bf_buy
FROM ea
"""

PURCHASE_INTERVALS_SQL = ORDERED_EVENTS_SQL + _PURCHASES_SQL + """
SELECT userid, CAST(k AS BIGINT) AS purchase_seq, coalesce(gap, 0) AS gap_seconds FROM pb
WHERE k >= 2 OR (SELECT count(*) FROM pb b WHERE b.userid = pb.userid) = 1
"""

RECENCY_WEIGHTED_MEAN_SQL = ORDERED_EVENTS_SQL + _PURCHASES_SQL + """
SELECT userid, coalesce(sum((k - 1) * (k - 1) * gap) FILTER (WHERE k >= 2) / sum((k - 1) * (k - 1)) FILTER (WHERE k >= 2), 0)
  AS weighted_mean FROM pb GROUP BY userid
"""

RECENCY_WEIGHTED_STD_SQL = ORDERED_EVENTS_SQL + _PURCHASES_SQL + """
, um AS (SELECT userid, coalesce(sum((k - 1) * (k - 1) * gap) FILTER (WHERE k >= 2)
                / sum((k - 1) * (k - 1)) FILTER (WHERE k >= 2), 0) AS m FROM pb GROUP BY userid)
SELECT userid, coalesce(sqrt(sum((k - 1) * (k - 1) * (gap - m) * (gap - m)) FILTER (WHERE k >= 2)
       / sum((k - 1) * (k - 1)) FILTER (WHERE k >= 2)), 0) AS weighted_std
FROM pb JOIN um USING (userid) GROUP BY userid
"""
