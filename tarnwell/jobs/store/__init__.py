"""Jobs that read and maintain the feature store and its catalog."""
