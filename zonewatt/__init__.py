"""Hourly electricity load forecasting and weather preparation on Apache Spark."""

__version__ = "0.1.0"
