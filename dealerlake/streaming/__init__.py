"""Structured Streaming jobs that update tables as extracts arrive.

Rows may arrive months late and must not be dropped, so an event-time watermark could never expire state.
State is therefore kept in the lake's partitioned tables rather than in Spark's state store, and micro-batch
merges are idempotent and order-independent.
"""
