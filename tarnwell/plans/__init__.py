"""Multi-step pipelines that write data: transformations, loads, feature builds and the daily run."""
