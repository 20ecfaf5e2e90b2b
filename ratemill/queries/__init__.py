"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Date parameters default to a fixed run so that results are reproducible and comparable. Queries that write data use
a new directory under ``spark.checkpoint.dir`` and never modify their input. The ``sql`` package contains reference
SQL implementations of the queries.
"""
