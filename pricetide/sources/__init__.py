"""Readers for price observations and a table store with atomic commits."""
