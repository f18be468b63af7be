"""Readers and writers for feeds and stored tables."""
