"""Readers, writers and cleaning steps for the page-view log."""

from clickfeatures.sources.clickstream import (
    bind_columns,
    dedup_pageviews,
    ingest,
    normalize_event_time,
    read_table,
)

__all__ = [
    "bind_columns",
    "dedup_pageviews",
    "ingest",
    "normalize_event_time",
    "read_table",
]
