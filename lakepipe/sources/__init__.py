"""Readers of the raw tables: API responses, landing lines, file listings."""
