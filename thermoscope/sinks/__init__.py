"""Sinks: text lines, the chunked buffered sink, and idempotent table merges."""
