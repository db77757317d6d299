"""Pipeline jobs and reports.

Each module contains DataFrame transformations, jobs that operate on a `Warehouse`, and entry points
`(spark, data_dir, ...)` that run them on a directory of tables. Entry points never modify that
directory. They write to their `target`, or to a session-scoped temporary warehouse.
"""
