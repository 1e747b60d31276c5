"""Hotspot analysis of reports by grid cell, address and postal area."""
