"""Entry points that expose each job as `query(spark, data_dir)`, returning a DataFrame.

`data_dir` holds the input tables as Parquet (see `inputs.DataFolder`) and is never modified. Jobs
that write use a fresh warehouse in the cluster's shared folder and return what they stored, so
these calls also serve as safe trial runs.
"""
