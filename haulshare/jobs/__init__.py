"""Batch jobs that maintain persisted tables. Each is safe to rerun after an interruption."""
