"""Queries on raw data: responses, dumps and payloads."""
