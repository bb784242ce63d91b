"""Test data builders, row comparison helpers, and pure-Python reference implementations of the jobs."""
