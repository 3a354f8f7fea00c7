"""Batch jobs: functions of ``(spark, data_dir)`` that apply operators to the input tables.

Jobs that write output also take ``output_dir``; see :class:`slopewise.sources.workspace.Workspace`.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries used by the tests.
"""
