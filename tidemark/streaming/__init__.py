"""Structured Streaming: the resumable consumer, its sinks, and micro-batch runs."""
