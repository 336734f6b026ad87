"""Clustering and prediction models trained on the request table with MLlib."""
