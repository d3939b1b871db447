"""Operators for images and their bounding box annotations."""
