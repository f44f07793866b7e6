"""Batch jobs, with one package per domain.

A job is a function that takes a SparkSession and the input directory and returns a DataFrame. Jobs
that write output also take `out_dir`; rerunning one with the same directory resumes or repeats the
previous run. Each package's `sql` module defines the expected results in plain DuckDB SQL.
"""
