"""Incremental loaders: Structured Streaming aggregates and batch merges into stored tables."""
