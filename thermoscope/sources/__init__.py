"""Scans of the raw sensor tables with declared schemas, and their cleaning."""

from thermoscope.sources.tables import (
    clean_readings,
    drop_copies,
    read_clock_marks,
    read_entries,
    read_keyed_values,
    read_people,
    read_readings,
    read_sink_records,
    read_threshold_updates,
    read_word_lists,
    rule_table,
    valid_readings,
    valid_updates,
)

__all__ = [
    "clean_readings",
    "drop_copies",
    "read_clock_marks",
    "read_entries",
    "read_keyed_values",
    "read_people",
    "read_readings",
    "read_sink_records",
    "read_threshold_updates",
    "read_word_lists",
    "rule_table",
    "valid_readings",
    "valid_updates",
]
