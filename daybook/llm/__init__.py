"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 as U+FFFD. Input is never truncated.
- Operators that add columns preserve existing ones, but overwrite any with an output column's name.
- Duplicate rows are preserved unless documented otherwise. An empty input produces an empty
  result with the usual output schema.
"""
