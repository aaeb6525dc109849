"""End-to-end jobs: read the input tables from a folder and run the operators.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that produce
tables for later stages also write them to the table store.
"""
