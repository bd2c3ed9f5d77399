"""Sources and sinks: stored Parquet tables, landing folders, CSV files and JDBC."""
