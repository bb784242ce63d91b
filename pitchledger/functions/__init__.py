"""Column expressions, and the small HTML helpers that run inside tasks."""
