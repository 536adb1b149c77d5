"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet`` and is never modified. Jobs that modify
a store work on their own copy in a new directory under ``spark.checkpoint.dir``. Output files are
also written there, unless the job is given a new ``folder`` to write to.
"""
