"""Readers and writers for the file formats that training and serving systems exchange."""
