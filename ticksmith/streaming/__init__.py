"""Checkpointed Structured Streaming jobs over the tick topics and the span feed."""
