"""Table readers and writers for Parquet, CSV, SQL databases and the work store."""
