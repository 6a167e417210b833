"""Shared test utilities: synthetic tables, brute-force reference implementations and assertion helpers."""
