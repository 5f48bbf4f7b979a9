"""Queries that validate staged data and audit the warehouse."""
