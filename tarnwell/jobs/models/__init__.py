"""Jobs that train models on the feature store and write predictions back to it."""
