"""Readers, writers and table storage. Paths can be any URI that Spark supports."""
