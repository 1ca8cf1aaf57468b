"""Predefined queries over a directory of screening tables. Each takes a SparkSession and the directory path.

Most modules have a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
