"""Spark jobs. Each takes a session and a data directory, composes operators, writes any outputs and returns a result.

Jobs that write output accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
