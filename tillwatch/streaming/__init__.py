"""Structured Streaming jobs that incrementally update the warehouse and alerts as new data arrives."""
