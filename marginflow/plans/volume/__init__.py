"""Actual and budget volumes and volume shares ("mix"), used as drivers for all allocations."""
