"""Audits and analyses of historical feed data."""
