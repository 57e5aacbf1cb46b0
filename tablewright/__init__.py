"""tablewright: warehouse and streaming data jobs on Spark DataFrames.

The library scores credit applicants with a rule scorecard, keeps versioned
wide-column cells as ordinary Parquet tables, counts words in batch and
streaming jobs, selects users with SQL requests that arrive on a topic, and
moves data among partitioned tables, cell tables, JDBC databases and record
(topic) tables.  Every operator is a DataFrame-to-DataFrame or Column-to-Column
function; I/O sits at the edges in ``sources`` and in the jobs of ``plans``
and ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
