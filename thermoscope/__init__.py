"""Event-time analytics over keyed sensor readings, built on Spark DataFrames.

The library turns raw sensor tables (readings, rule changelogs, keyed values,
sink records) into alerts, time-window aggregates, late-data reports, count
windows and inactivity counts.  Every operator is a plain ``DataFrame ->
DataFrame`` function; batch queries live in :mod:`thermoscope.plans` and the
streaming jobs in :mod:`thermoscope.streaming`.
"""

from thermoscope.config import Params

__all__ = ["Params"]
