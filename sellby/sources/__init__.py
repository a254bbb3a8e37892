"""Data I/O: table schemas, Parquet, CSV and JDBC sources, and output sinks."""
