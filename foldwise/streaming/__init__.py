"""Structured Streaming jobs that incrementally update an output table.

Each job processes all available input and then returns the output table, so it can be run on a schedule. Its
checkpoint is stored in its output directory, and the next run resumes from there, even after a crash.
"""
