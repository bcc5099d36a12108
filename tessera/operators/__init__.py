"""Relational operators as ``DataFrame -> DataFrame`` functions that chain with ``df.transform``."""
