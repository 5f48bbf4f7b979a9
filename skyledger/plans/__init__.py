"""Batch jobs that compose the operators and write tables. Every job is safe to rerun."""
