"""Imputation and forecasting models for the sales data, each evaluated on held-out rows."""
