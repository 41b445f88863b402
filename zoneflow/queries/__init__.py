"""Every job and analysis, exposed as a function of ``(spark, snapshot_dir)`` that returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir`` and return the output read back from it.
Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the equivalent DuckDB query over
the snapshot's tables. The tests compare the two results.
"""
