"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write data take an ``output`` path, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules define the same results in DuckDB SQL, as
independent reference implementations that the tests compare against.
"""
