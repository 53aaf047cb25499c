"""Enrich postcode-only loading locations with a name, address and contact number using Spark."""

__version__ = "0.1.0"
