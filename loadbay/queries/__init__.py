"""Ready-to-run queries over a data directory, each a function taking `(spark, data_dir)`.

See `loadbay.sources.extracts` for the directory layout. Queries that write data use a new lake in
the session's shared directory and never modify their input. Where a query has a SQL equivalent,
it is stored in `sql/` under the query's name.
"""
