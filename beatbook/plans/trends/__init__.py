"""Temporal patterns and trends in report counts."""
