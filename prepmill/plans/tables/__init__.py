"""Queries that profile, clean, sample and scale tables."""
