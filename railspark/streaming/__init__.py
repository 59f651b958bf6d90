"""Structured Streaming jobs: request dedup and volume, hold outcomes, purchases,
monthly sales and search demand, each restartable from its checkpoint."""
