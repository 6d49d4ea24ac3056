"""Batch queries over a folder of stored tables: one function ``(spark, root) -> DataFrame`` each.

``root`` is a folder holding the raw tables as ``<name>.parquet``.  Reference
SQL for DuckDB, stating what a query returns over the same tables, sits
beside the query as a module constant named ``<QUERY>_SQL``.
"""
