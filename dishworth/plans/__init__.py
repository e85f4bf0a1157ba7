"""Batch jobs.

Every job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that
write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A job module's companion `*_sql.py` holds the DuckDB reference queries
that the tests compare its results against.
"""
