"""Weather data sources and storage locations."""
