"""Sources and sinks: Parquet tables, JSON posting files and lines, JDBC."""
