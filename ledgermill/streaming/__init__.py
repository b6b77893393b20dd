"""Structured Streaming jobs that incrementally update a result folder as data arrives."""
