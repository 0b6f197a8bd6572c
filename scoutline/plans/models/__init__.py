"""Queries that fit rating, graph and forecasting models."""
