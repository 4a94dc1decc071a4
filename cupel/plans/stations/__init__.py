"""Incremental bike station pipeline: readings, dimensions, current state and hourly facts."""
