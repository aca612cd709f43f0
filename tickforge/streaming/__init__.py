"""Structured Streaming jobs: YAML files as they land, and bar records as they arrive.

Each job keeps its progress in a streaming checkpoint and applies every micro-batch with
``foreachBatch`` through idempotent writes keyed by the batch id or by a maximum-version merge,
so a restart after a stop neither skips nor double-applies input.

No watermark bounds the state: a restated bar may arrive months after the original and must
still replace it, so current bars live in Parquet tables partitioned by a hash bucket of the
ticker rather than in the streaming state store, and each micro-batch rewrites only the buckets
it touches.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def started(writer: DataStreamWriter, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query that ends with what is available, or one that goes on."""
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    return writer.trigger(**trigger).start()
