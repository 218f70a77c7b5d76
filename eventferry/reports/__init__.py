"""Batch reports on the topic, its consumers, the landing folder and the archive."""
