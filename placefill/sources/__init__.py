"""Readers and writers for input tables, CSV files, exports, stored tables and scratch space."""
