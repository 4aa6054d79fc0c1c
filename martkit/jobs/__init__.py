"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that build a
warehouse or mart table write it to the session's table store
(:class:`martkit.sources.TableStore`) and return the written rows; query jobs
return a lazy DataFrame over the raw tables.
"""
