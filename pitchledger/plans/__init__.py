"""Batch jobs that take storage locations, run operators and publish the resulting tables."""
