"""The jobs: functions of ``(spark, base_dir, ...)`` over the stored tables, each returning a DataFrame."""
