"""Data sources and sinks: input tables, uploaded files, scratch storage and the warehouse."""
