"""Build accounting uploads and reports from a book distributor's order and stock feeds."""

from daybook.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
