"""Spark jobs that predict which products a retailer will drop from its catalogue."""

__version__ = "0.1.0"
