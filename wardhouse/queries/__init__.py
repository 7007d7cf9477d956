"""Built-in queries over a Parquet extract. Each is a function that takes `(spark, data_dir)`.

Queries that write tables use a temporary directory under `spark.checkpoint.dir`, which is removed
when the process exits. Each query that can be expressed in SQL has a reference implementation in
an adjacent `.sql` file; see `wardhouse.queries.definitions`.
"""
