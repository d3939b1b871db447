"""Training examples, negative samples and recommendations from a log of user ratings."""
