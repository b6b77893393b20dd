"""Batch jobs: each combines operators and publishes its tables in a result folder."""
