"""Carrying side-table values onto the events of a visit without a join.

A side table keyed by (userid, sessionid, pos) holds values that become
valid at event ``pos`` of a visit (a purchase's statistics, a cart's item
prices, a product seen for the first time). All side tables are unioned
into the event stream as marker rows and carried forward in one running
window over the visit. The marker rows are hash partitioned exactly like
the events (same keys, same partition count), which the union keeps, so
the event table is neither shuffled nor joined again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfeatures.operators.windows import SESSION_KEYS


def carry_marks(
    events: DataFrame,
    latest: dict[str, DataFrame] | None = None,
    collected: dict[str, DataFrame] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per side table to ``events``.

    ``latest[name]`` has SESSION_KEYS, ``pos`` and one value column ``v``;
    column ``name`` is the value of the latest mark at or before each event
    of the visit (null before the first). ``collected[name]`` is shaped the
    same; column ``name`` is the array of all mark values so far.
    ``partitions`` is the events' partition count (by default
    ``spark.sql.shuffle.partitions``, as used by ``ordering.partition_by_visit``).
    """
    latest = latest or {}
    collected = collected or {}
    sides = {**latest, **collected}
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ev = events.withColumn("_kind", F.lit(1))
    for name, marks in sides.items():
        ev = ev.withColumn(f"_m{name}", F.lit(None).cast(marks.schema["v"].dataType))
    merged = ev
    for name, marks in sides.items():
        part = (
            marks.select(*SESSION_KEYS, "pos", F.col("v").alias(f"_m{name}"))
            .repartition(n, *SESSION_KEYS)
            .withColumn("_kind", F.lit(0))
        )
        merged = merged.unionByName(part, allowMissingColumns=True)
    w = (
        Window.partitionBy(*SESSION_KEYS)
        .orderBy("pos", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = [F.last(f"_m{name}", ignorenulls=True).over(w).alias(name) for name in latest]
    carried += [F.collect_list(f"_m{name}").over(w).alias(name) for name in collected]
    return (
        merged.select("*", *carried)
        .filter(F.col("_kind") == 1)
        .drop("_kind", *[f"_m{name}" for name in sides])
    )
