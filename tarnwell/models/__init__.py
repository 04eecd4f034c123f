"""Model-based features. Models are trained with Spark ML on all rows, never on a collected sample."""
