"""Structured Streaming versions of the batch jobs.

Observations can arrive days late and must still be processed, so no watermark could safely evict state.
Unbounded state is therefore kept in warehouse tables instead of Spark's state store, and each
micro-batch rewrites only the affected daily partitions.
"""
