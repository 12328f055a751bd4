"""Forecasting, segmentation, recommendation and risk models trained on billing and ledger data."""
