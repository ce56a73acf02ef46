"""Named jobs: each function takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` holds the tables described in :class:`shoptrail.sources.TableSet`.
"""
