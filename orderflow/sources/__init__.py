"""Sources and sinks: message transports, Parquet tables, synthetic orders."""
