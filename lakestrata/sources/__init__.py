"""Readers for landing feeds and stored tables."""
