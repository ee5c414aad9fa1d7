"""Column expressions for per-post rules, shared by batch and streaming queries."""
