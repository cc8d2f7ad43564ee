"""Readers and writers for point tables, text dumps and tables that are appended to in batches."""
