"""Typed readers of the raw inputs, landing jobs and storage writers."""
