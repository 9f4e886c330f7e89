"""Sources and sinks: landed CSV exports, CSV exports, JSON documents, Parquet tables."""
