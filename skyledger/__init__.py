"""Skyledger: an hourly weather data warehouse and analytics library built on PySpark."""

__version__ = "0.1.0"
