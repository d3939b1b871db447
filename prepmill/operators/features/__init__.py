"""Parsing and encoding of three kinds of raw records: ad impressions, forum comments and census lines."""
