"""Data I/O: input schemas, output folders, incremental tables and extracts."""
