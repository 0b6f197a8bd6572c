"""Ratings, graph algorithms and machine learning models."""
