"""Queries that answer scouting requests."""
