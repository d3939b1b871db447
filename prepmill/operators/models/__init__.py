"""Loading, training and serving models."""
