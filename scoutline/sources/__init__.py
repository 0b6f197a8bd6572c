"""Readers and writers for the raw zone, input tables, stored tables and scratch space."""
