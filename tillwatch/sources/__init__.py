"""Data sources and sinks: input table directories, JSON exports and the audit store."""
