"""Datasets for dashboard charts and tables."""
