"""Named jobs over the raw tables.

Each job is a function ``(spark, folder)`` that reads the raw tables from
``folder`` (Parquet files ``<table>.parquet``), runs one workflow and returns
its result as a DataFrame.  Jobs that save tables write them under the
session's tables root (``statframe.session``) and return the written table.
"""
