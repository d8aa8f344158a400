"""Column expressions for timestamps, exact decimal arithmetic, strict JSON parsing and display formatting."""
