"""Generic DataFrame transformations, independent of the crime data."""
