"""Jobs over named tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
Parquet tables in ``tables_dir`` and returns its result lazily, except where
the job's purpose is to write (a quarantine, a landed table, a stream sink):
those write below ``spark.checkpoint.dir`` and return the written table.
"""
