"""Column expressions shared by the operators: time buckets and printed forms."""
from thermoscope.functions.time import event_time, window_start

__all__ = [
    "event_time",
    "window_start",
]
