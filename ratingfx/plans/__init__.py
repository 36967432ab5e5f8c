"""End-to-end jobs. Each job takes ``(spark, data_dir)``, reads the tables
``<data_dir>/<name>.parquet`` and returns its result as a DataFrame."""
