"""Spark jobs for an investment research desk: positions, market data, research and ratings."""

__version__ = "0.1.0"
