"""Readers of stored tables and landed pages."""
