"""eventlens: clickstream and event-log analytics on Apache Spark.

Trending items and pages over sliding windows, page views, exact and
approximate unique visitors, marketing-channel counts, regional ad
statistics with a daily click cap, repeated login failures and orders not
paid in time, as DataFrame functions for batch tables and Structured
Streaming.
"""

from eventlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
