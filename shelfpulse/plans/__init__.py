"""Runnable jobs and named queries over a folder of input tables.

Every public function here takes ``(spark, base_dir)``: it reads the input
tables from ``base_dir`` and returns the query's result as a DataFrame.
Jobs that also write files put them in a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""
