"""Victims of aggravated assault by age."""
