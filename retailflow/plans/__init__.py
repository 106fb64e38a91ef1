"""Pipelines (pure compositions of operators) and jobs (pipelines with storage)."""
