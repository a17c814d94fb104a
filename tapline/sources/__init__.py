"""Readers and writers for the forum store."""
