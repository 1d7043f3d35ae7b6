"""Complete jobs. Each public function takes ``(spark, data_dir)`` where
``data_dir`` holds the raw tables as ``<name>.parquet``, and returns a
DataFrame; jobs that write also take or create an output location."""
