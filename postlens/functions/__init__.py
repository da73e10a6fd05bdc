"""Column expressions and small per-image helpers that run on executors."""
