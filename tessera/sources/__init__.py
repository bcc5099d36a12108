"""Readers and writers: the stored tables, delimited text and raw drop files."""
