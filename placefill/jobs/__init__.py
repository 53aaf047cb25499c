"""Batch job entry points. Each reads its input paths, runs a plan, writes its outputs and reports metrics."""
