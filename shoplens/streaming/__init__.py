"""Structured Streaming jobs that keep the funnel, counters, brand days and sessions current."""
