"""Built-in jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that also write tables, models or a report take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
