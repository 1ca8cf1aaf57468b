"""End-to-end jobs. Each takes input DataFrames, writes a directory of result tables and returns the main one."""
