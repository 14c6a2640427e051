"""Named reports: functions that take ``(spark, data_dir)`` and query Parquet tables."""
