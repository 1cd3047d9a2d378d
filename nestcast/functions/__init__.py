"""Column expressions: calendar parts, holiday tests, rounding and metric aggregates."""
