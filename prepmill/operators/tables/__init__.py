"""Profiling, cleaning, sampling and feature preparation for tabular data."""
