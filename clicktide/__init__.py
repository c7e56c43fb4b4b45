"""E-commerce event analytics for Spark batch and streaming workloads."""

__version__ = "0.1.0"
