"""Composite jobs: each reads a folder of input tables and returns the result DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet table per input
(``bar_records``, ``bar_files``, ``listings``, ``stock_store``, ``price_store``,
``metric_store``).  Parameters beyond that have defaults and can be passed by keyword.
"""
