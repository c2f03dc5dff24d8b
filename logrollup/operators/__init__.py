"""Rollups, detail views, flattening, filters, ranking operators and data checks."""
