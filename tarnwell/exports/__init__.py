"""Export features and their metadata from the lake."""
