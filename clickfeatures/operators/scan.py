"""Scans over a user's visits in history order, split into chunks.

A window over all of one user's visits runs in one task; for a crawler that
is a large share of all visits. Here the visits are cut into chunks, each a
contiguous stretch of the user's history: every scan is computed inside the
chunk (windows partitioned by user and chunk) and completed with a prefix
over the user's chunks, a table with one row per user and chunk.

Rows in time order are cut by day. Visits in the order of their ids are cut
where a sample of the ids says, and numbered visits by their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.functions.columns import MICROS_PER_DAY

CHUNK_MICROS = MICROS_PER_DAY
#: Numbered visits of one chunk.
CHUNK_VISITS = 1024
#: Ids sampled to cut a column's range, and pieces it is cut into.
SAMPLED_IDS, ID_RANGES = 4096, 128


def chunk_of(start_micros: Column, chunk_micros: int = CHUNK_MICROS) -> Column:
    return F.floor(start_micros / F.lit(chunk_micros)).cast("long")


def chunk_of_visit() -> Column:
    """The chunk of a visit by its number in the user's history."""
    return F.floor(F.col("session_seq") / F.lit(CHUNK_VISITS)).cast("long")


def chunk_of_id(rows: DataFrame, name: str) -> Column:
    """The range of values of text column ``name`` that a row lies in, in ascending order.

    The ranges hold about equally many distinct values, by a sample of them.
    """
    sample = rows.select(name).distinct().orderBy(F.xxhash64(name), name).limit(SAMPLED_IDS)
    values = sorted(r[0] for r in sample.collect())
    cuts = sorted({values[len(values) * i // ID_RANGES] for i in range(1, ID_RANGES)} if values else ())
    below = F.filter(F.array(*map(F.lit, cuts)).cast("array<string>"), lambda cut: cut <= F.col(name))
    return F.size(below).cast("long")


def scan_visits(
    visits: DataFrame,
    order: list[str],
    lags: list[str] = (),
    prior_sums: list[str] = (),
    prior_max: list[str] = (),
    prior_last: list[str] = (),
    later_first: list[str] = (),
    chunk: str = "_chunk",
) -> DataFrame:
    """Add scans over each user's visits in ``order`` (which must sort by ``chunk`` first).

    For a column x: ``lag_x`` is x of the previous visit; ``before_x`` the
    sum of x over earlier visits (0 with none); ``max_x`` its maximum over
    them; ``last_x`` the latest non-null x of an earlier visit; ``next_x`` the
    earliest non-null x of a later visit. Rows of any other grain scan alike.
    """
    asc = Window.partitionBy("userid", chunk).orderBy(*order)
    desc = Window.partitionBy("userid", chunk).orderBy(*[F.col(c).desc() for c in order])
    earlier = asc.rowsBetween(Window.unboundedPreceding, -1)
    later = desc.rowsBetween(Window.unboundedPreceding, -1)
    key = F.struct(*order)

    local = visits.select(
        "*",
        (F.row_number().over(asc) == 1).alias("_first_in_chunk"),
        *[F.lag(c).over(asc).alias(f"_lag_{c}") for c in lags],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_sum_{c}") for c in prior_sums],
        *[F.max(c).over(earlier).alias(f"_max_{c}") for c in prior_max],
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"_last_{c}") for c in prior_last],
        *[F.last(c, ignorenulls=True).over(later).alias(f"_next_{c}") for c in later_first],
    )
    per_chunk = visits.groupBy("userid", chunk).agg(
        *[F.max_by(c, key).alias(f"_cl_{c}") for c in lags],
        *[F.sum(c).alias(f"_ct_{c}") for c in prior_sums],
        *[F.max(c).alias(f"_cm_{c}") for c in prior_max],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), key)).alias(f"_cn_{c}") for c in prior_last],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), key)).alias(f"_cf_{c}") for c in later_first],
    )
    by_chunk = Window.partitionBy("userid").orderBy(chunk)
    chunk_earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunk_later = Window.partitionBy("userid").orderBy(F.col(chunk).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefixes = per_chunk.select(
        "userid",
        chunk,
        *[F.lag(f"_cl_{c}").over(by_chunk).alias(f"_pl_{c}") for c in lags],
        *[F.coalesce(F.sum(f"_ct_{c}").over(chunk_earlier), F.lit(0)).alias(f"_ps_{c}") for c in prior_sums],
        *[F.max(f"_cm_{c}").over(chunk_earlier).alias(f"_pm_{c}") for c in prior_max],
        *[F.last(f"_cn_{c}", ignorenulls=True).over(chunk_earlier).alias(f"_pn_{c}") for c in prior_last],
        *[F.last(f"_cf_{c}", ignorenulls=True).over(chunk_later).alias(f"_pf_{c}") for c in later_first],
    )
    out = local.join(prefixes, ["userid", chunk])
    cols = [F.col(c) for c in visits.columns]
    cols += [F.when(F.col("_first_in_chunk"), F.col(f"_pl_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"lag_{c}")
             for c in lags]
    cols += [(F.col(f"_ps_{c}") + F.col(f"_sum_{c}")).alias(f"before_{c}") for c in prior_sums]
    cols += [F.greatest(F.col(f"_pm_{c}"), F.col(f"_max_{c}")).alias(f"max_{c}") for c in prior_max]
    cols += [F.coalesce(F.col(f"_last_{c}"), F.col(f"_pn_{c}")).alias(f"last_{c}") for c in prior_last]
    cols += [F.coalesce(F.col(f"_next_{c}"), F.col(f"_pf_{c}")).alias(f"next_{c}") for c in later_first]
    return out.select(*cols)
