"""End-to-end jobs. Each takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that also write tables, models or reports take an ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
