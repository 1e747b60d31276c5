"""Batch jobs over the change feed of inserts, updates and deletes."""
