"""Structured Streaming jobs over raw report files.

Both jobs use ``foreachBatch`` with an idempotent merge, so a micro-batch that is
replayed after a failure (the checkpoint records progress) leaves the target as
if it ran once.
"""

from opsfold.streaming.jobs import raw_table_stream, stream_feed_freshness, stream_upsert_feed

__all__ = ["raw_table_stream", "stream_feed_freshness", "stream_upsert_feed"]
