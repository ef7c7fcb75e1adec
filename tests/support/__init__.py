"""Helpers for building small test archives and comparing job outputs."""
