"""Batch jobs: each reads an input directory, publishes to an output directory and returns its main result."""
