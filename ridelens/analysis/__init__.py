"""Aggregations for exploratory charts and data-quality reports."""
