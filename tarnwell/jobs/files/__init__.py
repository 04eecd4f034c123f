"""Jobs that write and scan file directories and path-based tables."""
