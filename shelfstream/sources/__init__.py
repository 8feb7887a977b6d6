"""Readers for topic dumps, demand tables and topic streams."""
