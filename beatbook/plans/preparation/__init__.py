"""Row-level tables prepared for downstream analyses."""
