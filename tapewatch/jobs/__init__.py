"""Batch jobs: entry points that take input and output paths and write their results."""
