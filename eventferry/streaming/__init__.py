"""Streaming query management and the streaming jobs that maintain derived tables."""
