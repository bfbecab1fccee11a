"""Batch jobs: each reads its inputs, chains operators and publishes to an output folder."""
