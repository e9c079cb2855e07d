"""End-to-end jobs that read a directory of input tables and return a DataFrame.

Every job takes ``(spark, tables_dir)``. Jobs that write files also take an ``output`` path, which
defaults to a new directory under ``spark.checkpoint.dir``. See :mod:`lexitally.plans.catalog` for
the job registry.
"""
