"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the tables defined in :mod:`tillwise.sources.erp`. Jobs that publish tables also
take ``output_dir``, which defaults to a scratch directory scoped to the application's lifetime.
The ``sql`` directory next to the jobs contains equivalent queries in plain DuckDB SQL.
"""
