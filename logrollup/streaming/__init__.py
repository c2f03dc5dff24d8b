"""Structured Streaming upkeep of detail views and rollups."""
