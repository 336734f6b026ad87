"""Loads, validates and analyzes a city's service requests with Apache Spark."""

__version__ = "0.1.0"
