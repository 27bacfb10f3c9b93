"""Structured Streaming forms of the incremental loads."""

from vidstar.streaming.landing_stream import (
    stream_comment_increments,
    stream_lake_to_staging,
    stream_landing_to_staging,
)

__all__ = [ "stream_landing_to_staging"]
