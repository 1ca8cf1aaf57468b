"""Readers for tables and CSV exports, and writers for reports and persisted tables."""
