"""Batch jobs: each reads raw tables, composes operators and writes its tables.

Every public job takes ``(spark, source_dir, ...)`` and returns a DataFrame.
Jobs that publish tables write them under the :class:`~skyway.warehouse.Warehouse`
of their source folder and return what they wrote.
"""
