"""Structured Streaming scoring of visit messages and visit files."""
