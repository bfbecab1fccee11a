"""Readers for landed files, loaded feeds and lookup tables."""
