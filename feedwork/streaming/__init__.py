"""Structured Streaming: topic sources and sinks, keyed tables written per micro-batch, restartable jobs."""
