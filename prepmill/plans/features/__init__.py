"""Feature pipelines for ad impressions, forum comments and census files."""
