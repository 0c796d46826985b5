"""Readers and writers for the engine's tables, topics and files."""
