"""Named queries over a directory of tables, each a function of ``(spark, data_dir)``.

If a query's job writes files, the query directs them to a scratch directory and returns the job's result.
The ``*_sql`` modules provide independent reference implementations in DuckDB SQL for the tests.
"""
