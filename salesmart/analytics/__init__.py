"""Profit analysis of cleaned order lines by customer, product, order, territory and time."""
