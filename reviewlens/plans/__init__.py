"""Named queries over a folder of tables (see `sources.tables`).

Each query takes `(spark, folder)` and returns a DataFrame. Queries that write to disk also take
`output`, which defaults to a new folder under `spark.checkpoint.dir`. Each `*_sql` module
reimplements the matching module's queries in DuckDB SQL, as an independent reference for tests.
"""
