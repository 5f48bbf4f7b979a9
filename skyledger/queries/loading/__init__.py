"""Queries that load the warehouse and refresh its derived tables."""
