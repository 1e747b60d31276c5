"""Incidents that involve a weapon."""
