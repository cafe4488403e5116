"""Window specifications shared by the feature operators.

Work happens at three grains, all keyed by user:

* event grain, windows within one visit: ``partitionBy(userid, sessionid)``;
* session grain, windows over a user's visits: ``partitionBy(userid)`` on a
  table with one row per visit;
* purchase grain, windows over a user's purchases.

Running values over a user's whole history are never computed with an
event-grain window over the user: they are a prefix over earlier visits
(session grain) plus a running value inside the visit (event grain). That
keeps one heavy user (a crawler, the pooled "" user) spread over as many
tasks as it has visits, instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec

SESSION_KEYS = ["userid", "sessionid"]


def visit() -> WindowSpec:
    """Events of one visit in history order (by in-visit position)."""
    return Window.partitionBy(*SESSION_KEYS).orderBy("pos")


def whole_visit() -> WindowSpec:
    return Window.partitionBy(*SESSION_KEYS)


def running(w: WindowSpec) -> WindowSpec:
    """Rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prior(w: WindowSpec) -> WindowSpec:
    """Rows strictly before the current one."""
    return w.rowsBetween(Window.unboundedPreceding, -1)
