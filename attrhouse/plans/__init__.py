"""Jobs over a folder of source tables.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
that write tables put them in a new folder under the session's shared
``spark.checkpoint.dir`` (see :func:`attrhouse.sources.sinks.work_root`).
"""
