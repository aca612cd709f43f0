"""Sources and sinks: Parquet tables, YAML deliveries, CSV exports, JDBC and the table store."""
