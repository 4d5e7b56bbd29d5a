"""Readers of the raw tables and of the download log."""
