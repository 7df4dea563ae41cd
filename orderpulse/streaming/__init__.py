"""Checkpointed streams: bronze ingest, clean-orders upsert and running summaries."""
