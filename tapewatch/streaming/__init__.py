"""Structured Streaming operators and the long-running jobs built from them."""
