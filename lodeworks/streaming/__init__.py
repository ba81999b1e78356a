"""Structured Streaming jobs that incrementally update persisted tables as files arrive."""
