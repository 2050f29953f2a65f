"""Incremental jobs on Structured Streaming: daily order totals and the risk queue."""
