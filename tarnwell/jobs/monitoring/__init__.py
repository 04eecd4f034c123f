"""Jobs that report on the health of stored features."""
