"""General ledger plans: classified balances, derived cost pools and financial statements."""
