"""Jobs that train, export and evaluate models."""
