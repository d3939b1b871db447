"""Batch explanations for tables of predictions. Every method treats the model as a black box."""
