"""Ready-made jobs over an archive folder.

Each job is a function ``(spark, root)`` that reads the tables it needs from
the folder ``root`` (``<root>/<table>.parquet``), applies the operators with
the job's parameters, and returns a DataFrame. Jobs that store tables write
them under the session's checkpoint folder (``spark.checkpoint.dir``), which
on a cluster is a shared location.
"""
