"""The feature store: feature values, the feature catalog and label events."""

FEATURE_DATABASE = "feature_store"
