"""Reports built on the line fact: long-format P&L, loss-making customers and management views."""
