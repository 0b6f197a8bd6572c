"""Queries on leagues, tournaments, teams and players."""
