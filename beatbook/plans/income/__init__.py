"""Income per person by ZIP code."""
