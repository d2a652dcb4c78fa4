"""Batch jobs that modify a warehouse. All are safe to rerun after a failure."""
