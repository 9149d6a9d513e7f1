"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

A query that wraps a job writes to a new directory under `spark.checkpoint.dir` and returns the
stored output. To choose the output location, call the job in `shelfspan.jobs` directly.
"""
