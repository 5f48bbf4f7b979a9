"""Statistical models fitted to warehouse data."""
