"""Shared column expressions for arithmetic, fiscal periods and text."""
