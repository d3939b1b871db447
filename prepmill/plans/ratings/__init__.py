"""Jobs that prepare and evaluate recommender data."""
