"""Jobs and reports, organized by subject area.

Functions that take ``(spark, sf_dir)`` are query entry points: they read raw tables from the ``sf_dir``
directory and return a result. Those that publish tables write to the warehouse directory ``output``,
overwriting them on reruns, or to a new scratch directory if it is omitted. Other functions take
DataFrames or paths and work on any data with the same schema.
"""
