"""Tokenizing, pairing, masking and packing of text corpora."""
