"""Restartable batch run of the four standing reports."""
