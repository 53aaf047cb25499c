"""Slow, pure-Python reference implementations of queries that SQL cannot express, sharing no code with the library."""
