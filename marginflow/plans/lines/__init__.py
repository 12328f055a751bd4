"""Billing lines and their measures and allocations."""
