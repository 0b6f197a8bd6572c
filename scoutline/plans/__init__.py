"""Predefined queries over a directory of input tables. Each takes a SparkSession and the directory path.

Most queries have a companion ``.sql`` file with a reference implementation in DuckDB SQL. It documents
the business rules and provides the expected results for tests; the library never runs it.
"""
