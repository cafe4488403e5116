"""Structured Streaming jobs over the page-view log: exactly-once ingestion,
hourly page counts, inactivity windows, running user totals and cart
abandonment alerts."""
