"""Jobs that export features and their metadata to downstream systems."""
