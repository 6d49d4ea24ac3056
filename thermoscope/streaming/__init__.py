"""Structured Streaming jobs: the sensor job's live branches and its stateful dormant jobs."""
