"""Sources and sinks: feed tables, raw lines, message topics, result tables."""

from eventlens.sources.tables import distinct_events, read_feed, read_feed_stream

__all__ = ["distinct_events", "read_feed", "read_feed_stream"]
