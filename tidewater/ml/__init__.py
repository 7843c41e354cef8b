"""MLlib building blocks: dense id indexing, feature encoding, tuning and metrics."""
