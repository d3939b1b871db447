"""Evaluation metrics aggregated over tables of predictions."""
