"""Built-in queries over a warehouse directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read back from it.
"""
