"""Batch jobs that apply the transformations in `plans` to stored tables within a transaction."""
