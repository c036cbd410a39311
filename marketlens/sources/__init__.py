"""Sources and sinks: delivered CSV records, bronze landing, Parquet and JDBC."""
