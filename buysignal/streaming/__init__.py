"""Structured Streaming jobs.

Each ``start`` returns its running queries and stores their checkpoints alongside its output, so restarting
with the same paths resumes without data loss or duplicates.
"""
