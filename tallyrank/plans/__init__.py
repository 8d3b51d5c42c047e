"""End-to-end jobs over a folder of tables.

Each job is a function ``(spark, tables, **params) -> DataFrame`` where
``tables`` is a folder holding one ``<name>.parquet`` per table. Default
parameters follow the platform's reporting calendar in ``calendar``.
"""
