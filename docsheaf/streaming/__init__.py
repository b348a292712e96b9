"""Structured Streaming sources and sinks for the library's reads and writes."""
