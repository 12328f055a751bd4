"""Incremental updates to stored tables for new files, corrections and late-arriving records."""
