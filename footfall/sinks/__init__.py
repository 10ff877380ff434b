"""Data sinks: directories, catalog tables, keyed tables and the raw archive."""
