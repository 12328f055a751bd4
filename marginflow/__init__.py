"""Margin analytics on Spark: from billing and ledger rows to a line-level P&L."""

__version__ = "0.1.0"
