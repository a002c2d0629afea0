"""Boosted tree models: storage format, training and scoring."""
