"""Forecasts of first-inning runs from pitch-level baseball feeds, built on PySpark."""

__version__ = "0.1.0"
