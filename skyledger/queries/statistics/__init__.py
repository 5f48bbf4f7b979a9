"""Queries for statistical estimation, clustering and model fitting."""
