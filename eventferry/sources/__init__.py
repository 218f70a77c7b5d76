"""Data sources and sinks: topics, folders, tables and object stores."""
