"""Analyses of orders, customers, products and discounts, and reconciliation between reports."""
