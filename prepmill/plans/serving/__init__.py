"""Inference, evaluation and explanation jobs for saved models."""
