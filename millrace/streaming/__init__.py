"""Structured Streaming and change data capture: topics, sinks, changelog tables and polling."""
