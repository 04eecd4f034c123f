"""Jobs that load and maintain catalog tables."""
