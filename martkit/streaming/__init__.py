"""Structured Streaming maintenance of the warehouse from the change feed."""
