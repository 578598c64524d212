"""Batch jobs that operate on a store. Each is safe to rerun after an interruption at any point."""
