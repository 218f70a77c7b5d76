"""Operators that turn a table of documents into training data for language models.

They share these conventions:

- ``text`` names the input column, whose values are never truncated. Null is treated as an empty
  string, and invalid UTF-8 sequences as U+FFFD.
- ``keep`` names the input columns to pass through. An output column replaces a passthrough column
  with the same name (case-insensitive). All other columns are ignored regardless of their names.
- Every input row gets a result, duplicate rows get the same result, and empty input produces empty
  output.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning that executor's tasks.
"""
