"""Readers and writers for any file system that Spark supports."""
