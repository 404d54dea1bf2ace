"""Batch jobs: entry points that read paths, chain operators and write results."""
