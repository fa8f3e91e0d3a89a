"""Incremental ingestion of landed inputs with Structured Streaming (checkpointed, exactly-once progress)."""
