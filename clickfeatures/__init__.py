"""Clickstream feature engineering on Spark.

Turns an online shop's page-view log into per-event training rows for
purchase prediction (session activity, viewed-product and cart statistics,
previous-session summaries, purchase recency/frequency/value and
forward-looking purchase labels), plus the reports, layout jobs and live
streams built on the same event table.

Everything is expressed with DataFrame windows, aggregates and joins so that
Catalyst plans it and the work stays in the JVM.
"""

__all__ = ["schema", "sources", "functions", "operators", "plans", "streaming", "jobs"]
