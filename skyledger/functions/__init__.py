"""Column expressions for timestamps, time zones, keys, JSON and mergeable aggregates."""
