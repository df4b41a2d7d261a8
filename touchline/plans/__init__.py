"""Runnable jobs over a feed folder: model graph, full rebuild, incremental refresh."""
