"""Structured Streaming jobs: clean, quarantine, summarise and merge raw
trips continuously as files arrive, restartable from a checkpoint."""
