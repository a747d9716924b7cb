"""Where data comes from and goes to: CSV exports, the raw store, the status
lookup, and sinks (session views, Parquet tables, month folders, JDBC)."""
