"""Batch jobs and reports, composed from the operators.

Each job takes `(spark, data_dir)`, reads the tables in `data_dir` and returns a DataFrame. Jobs
that write also take an `output_dir`, which defaults to a new directory under the shared directory.
"""
