"""Ready-to-run jobs and reports over a directory containing the sales tables.

Each public function takes ``(spark, sf_dir)`` and returns a DataFrame. Each job runs in a new
warehouse under the session's shared checkpoint directory and does not modify the input tables.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds a
DuckDB reference query over views named after the tables. The tests check that the results match.
"""
