"""Batch jobs that read input tables, apply the library's transformations and write any outputs.

Each job takes a SparkSession and `data_dir`, the directory of input tables, and returns a
DataFrame. Single-table jobs also accept a direct path to the table, and `Feeds` can override the
path and column names of any table. If no output directory is given, a new one is allocated under
the session's shared directory.
"""
