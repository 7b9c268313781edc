"""Sources and sinks: Parquet tables and tab-separated text files."""
