"""Approximate aggregations using mergeable sketches."""
