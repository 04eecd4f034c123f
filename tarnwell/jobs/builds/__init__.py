"""Jobs that build features, write them to a feature store and register them."""
