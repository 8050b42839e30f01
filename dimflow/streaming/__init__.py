"""Structured Streaming: keep a dimension up to date from a change feed stream."""

from .upsert import StreamingDimension, read_feed_stream

__all__ = ["StreamingDimension", "read_feed_stream"]
