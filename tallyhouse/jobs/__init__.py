"""Batch jobs that write each warehouse layer, and the full refresh that runs them in order."""
