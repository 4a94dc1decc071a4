"""Reporting on a generic event feed of timestamped measurements by event type."""
