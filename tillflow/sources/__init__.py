"""Readers and writers for topics, archives and stored tables."""
