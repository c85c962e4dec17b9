"""Data sources and sinks: input directories, landing files, tables and scratch storage."""
