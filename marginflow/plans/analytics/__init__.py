"""Management analytics on the line-level fact table and billing records."""
