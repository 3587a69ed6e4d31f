"""Sources and sinks: snapshot tables, bronze JSON files, API responses, Parquet and JDBC."""
