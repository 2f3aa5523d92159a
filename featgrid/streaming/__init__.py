"""Streaming and incremental upkeep of per-shopper results."""
