"""Batch jobs that write tables and publish models. Each is safe to rerun after a failure."""
