"""Jobs: each reads the tables it needs from a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir, **params)``; jobs that also persist tables take an
``out_dir`` (default: a folder below the session's ``spark.checkpoint.dir``).
"""
