"""Streaming jobs that update tables incrementally as files arrive.

Late-arriving financial data must not be dropped, so these jobs use no watermarks. State is stored
in warehouse tables, where it can be pruned using file statistics, split for hot keys, and inspected
with SQL. Each micro-batch writes under its own batch ID and reads prior state only from earlier
batches, so retrying a batch after a restart is idempotent.
"""
