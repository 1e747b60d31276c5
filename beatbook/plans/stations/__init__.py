"""Station coverage analysis and location optimization."""
