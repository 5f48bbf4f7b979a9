"""Dashboard queries: views, measures and report pages."""
