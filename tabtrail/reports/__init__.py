"""Aggregations for the dashboard and the exploratory and data-quality reports."""
