"""Jobs: each reads its input tables, runs operators, writes its outputs.

Every job is also exposed as a function of ``(spark, tables_dir)`` that reads
the named Parquet tables in ``tables_dir`` and returns its result DataFrame.
"""
