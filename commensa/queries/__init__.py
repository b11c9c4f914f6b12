"""Predefined queries over a cohort stored as a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any side outputs are written to a new folder under
``spark.checkpoint.dir``; call the corresponding job in ``commensa.plans`` to set the output path yourself.
A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
