"""Spark jobs: functions that take ``(spark, data_dir)``, read their input tables and return a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` inputs, or a store written by another job. Jobs that write
output take an ``output_dir``, which defaults to a temporary directory under ``spark.checkpoint.dir`` that lasts
until the Spark application ends. Time-dependent jobs take an ``as_of`` timestamp. No job modifies ``data_dir``.
"""
