"""Discounts and price adjustments, from billed price conditions and from uploaded files."""
