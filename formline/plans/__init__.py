"""Jobs that read a directory of raw tables and return a DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that write output also accept ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
