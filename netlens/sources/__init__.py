"""Readers and writers: declared source schemas, raw loads and lake tables."""
