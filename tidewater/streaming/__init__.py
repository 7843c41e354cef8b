"""Structured Streaming jobs: file-stream readers, job builders and the pandas state
functions used by ``applyInPandasWithState``."""
