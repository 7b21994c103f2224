"""Milepost builds, validates, maintains and analyses a road-accident data lake on Apache Spark."""

__version__ = "0.1.0"
