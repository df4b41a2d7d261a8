"""Structured Streaming form of the per-match tables."""
