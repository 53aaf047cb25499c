"""Named queries over a folder containing the standard tables. Each query takes ``(spark, data_dir)``.

A query backed by a job runs the entire job, writes its outputs to a new scratch folder, and returns the
job's result. Queries expressible in plain SQL have a DuckDB reference implementation in ``sql/<query>.sql``.
"""
