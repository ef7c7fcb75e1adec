"""Readers for archives and writers for published tables."""
