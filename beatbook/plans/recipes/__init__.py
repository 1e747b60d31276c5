"""Recipes for common queries, each demonstrating one building block.

Run them as they are or copy them as templates for new jobs. Where an equivalent SQL query exists,
it is defined directly above the function.
"""
